WITH RECURSIVE pairs AS (
    SELECT dimension, member_key, label, bool_or(stored) AS stored
    FROM (SELECT dimension, member_key, label, false AS stored FROM {{mentions}}
          UNION ALL
          SELECT *, true FROM {{stored_members}})
    WHERE label <> ''
    GROUP BY ALL),
links AS (
    SELECT DISTINCT dimension, one.label AS source, other.label AS target
    FROM pairs AS one JOIN pairs AS other USING (dimension, member_key)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.dimension, reach.source, links.target
    FROM reach JOIN links ON links.dimension = reach.dimension AND links.source = reach.target),
roots AS (SELECT dimension, source AS label, min(target) AS group_label FROM reach GROUP BY ALL)
SELECT dimension, member_key, label, stored, group_label,
       count(DISTINCT member_key) OVER tangle AS group_keys,
       count(DISTINCT label) OVER tangle AS group_labels
FROM pairs JOIN roots USING (dimension, label)
WINDOW tangle AS (PARTITION BY dimension, group_label)
QUALIFY count(*) OVER tangle > 1
