WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS largest
    FROM pages
), judged AS (
    SELECT *, IF(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest, largest, NULL) AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
