-- The first label of each new key, with the key that owns that label.
(SELECT dimension, fed.member_key, ordinal, label,
        coalesce(stored.member_key,
                 arg_min(fed.member_key, ordinal) OVER (PARTITION BY dimension, label)) AS owner_key
 FROM {{mentions}} AS fed
 LEFT JOIN {{stored_members}} AS stored USING (dimension, label)
 WHERE is_new AND ordinal = label_ordinal)
