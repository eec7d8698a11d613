SELECT * FROM {{proposals}}
WHERE member_key <> owner_key
