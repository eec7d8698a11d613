-- Each feed row once per dimension in which it has a key, with what is known about that key.
(SELECT fed.*, stored.label IS NULL AS is_new,
        min(ordinal) OVER member AS first_ordinal,
        min(ordinal) FILTER (fed.label IS NOT NULL) OVER member AS label_ordinal,
        coalesce(stored.label, arg_min(fed.label, ordinal) OVER member) AS known_label
 FROM (SELECT ordinal, 'state' AS dimension, state_abbreviation AS member_key, state AS label
       FROM birth_feed
       UNION ALL
       SELECT ordinal, 'education', education_level_code::VARCHAR, mother_education_level
       FROM birth_feed) AS fed
 LEFT JOIN {{stored_members}} AS stored USING (dimension, member_key)
 WHERE member_key IS NOT NULL
 WINDOW member AS (PARTITION BY dimension, member_key))
