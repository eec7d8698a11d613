-- Every CSV line but the headers, with its nine fields as a list, which is null if it is malformed.
(SELECT file_id, line_no, line,
        CASE WHEN regexp_full_match(line, '([^,"]|"[^"]*")*(,([^,"]|"[^"]*")*){8}') THEN
            [CASE WHEN raw <> '' THEN
                 replace(regexp_replace(raw, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') END
             FOR raw IN regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)]
        END AS fields
 FROM csv_lines
 WHERE line_no <> 1)
