WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html FROM pages
), judged AS (
    SELECT page_id, html,
           if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
