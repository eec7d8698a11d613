WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS original,
           payload_bytes >= 1000 AND page_id < original AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to, url
FROM payloads
