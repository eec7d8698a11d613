WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY 1
), folded AS (
    SELECT doc_id, [source] AS host, md5(text) AS content, generate_subscripts(lines, 1) AS place,
           unnest([regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                      '[^\x20\x09-\x0D]+') FOR line IN lines]) AS line
    FROM texts
), common AS (
    SELECT host, line, count(DISTINCT content) AS uses FROM folded GROUP BY ALL HAVING uses > 10
), depleted AS (
    SELECT doc_id, sum(if(uses IS NULL, len(line), 0)) / sum(len(line)) AS own
    FROM folded LEFT JOIN common USING (host, line) GROUP BY 1 HAVING own < 0.5
), shingled AS (
    SELECT doc_id, list_distinct([lower(array_to_string(words[i:i + 4], ' '))
                                  FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingles
    FROM texts JOIN depleted USING (doc_id)
), led AS (
    SELECT host, line, doc_id, content, first(doc_id) OVER closest AS leader
    FROM folded JOIN common USING (host, line) JOIN depleted USING (doc_id)
    WINDOW closest AS (PARTITION BY host, line ORDER BY own, doc_id)
    QUALIFY content != first(content) OVER closest
), near AS (
    SELECT host, line, count(DISTINCT content) AS copies
    FROM led JOIN shingled ours USING (doc_id) JOIN shingled theirs ON theirs.doc_id = leader
    WHERE len(list_intersect(ours.shingles, theirs.shingles))
          / len(list_distinct(ours.shingles || theirs.shingles)) >= 0.8
    GROUP BY ALL
), frequent AS (
    SELECT doc_id, len(line) AS words,
           place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM folded JOIN common USING (host, line) LEFT JOIN near USING (host, line)
    WHERE uses - coalesce(copies, 0) > 10
), boilerplate AS (
    SELECT doc_id, words FROM frequent QUALIFY sum(words) OVER (PARTITION BY doc_id, run) >= 3
), removed AS (
    SELECT doc_id, count(*) AS lost_lines, sum(words)::BIGINT AS lost_words FROM boilerplate GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(lost_words, 0) <= n_words AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN removed USING (doc_id)
