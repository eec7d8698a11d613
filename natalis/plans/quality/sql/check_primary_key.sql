SELECT * FROM {{duplicate_rows}}
