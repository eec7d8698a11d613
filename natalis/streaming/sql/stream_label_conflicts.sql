SELECT dimension, member_key, label, known_label,
       count(*) AS row_count, min(ordinal) AS first_ordinal, max(ordinal) AS last_ordinal
FROM {{mentions}}
WHERE label <> known_label
GROUP BY dimension, member_key, label, known_label
