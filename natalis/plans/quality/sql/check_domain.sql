SELECT ordinal, batch_id, gender FROM birth_feed WHERE gender <> 'M' AND gender <> 'F'
