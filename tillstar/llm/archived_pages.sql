-- The record of each page: a revisit if a page with a smaller id has the same payload of at least 100 bytes.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), records AS (
    SELECT *, CASE WHEN strlen(payload) >= 100 AND page_id <> first_id THEN first_id END AS refers_to FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM records
