WITH ranked AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           payload_bytes >= 1000 AND row_number() OVER copies > 1 AS revisits, first(page_id) OVER copies AS original
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, IF(revisits, 'revisit', 'response') AS record_type,
       IF(revisits, original, NULL) AS refers_to
FROM ranked
