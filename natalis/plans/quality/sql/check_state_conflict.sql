SELECT ordinal, member_key AS state_abbreviation, label AS state, known_label,
       'State abbreviation ' || member_key || ' does not match state name ' || label
           || '. Previous state name was ' || known_label AS message
FROM {{mentions}}
WHERE dimension = 'state' AND label <> known_label
