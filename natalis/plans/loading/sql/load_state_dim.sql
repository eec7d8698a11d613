SELECT state_abbreviation, state, NULL::BIGINT AS first_ordinal FROM state_dim
UNION ALL
SELECT member_key, label, ordinal FROM {{proposals}}
WHERE dimension = 'state' AND member_key = owner_key
