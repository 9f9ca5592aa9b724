-- Each page's record: equal payloads of 1,000 bytes or more revisit the one with the largest id.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), stored AS (
    SELECT page_id, payload,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS stored_as
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(stored_as = page_id, 'response', 'revisit') AS record_type,
    nullif(stored_as, page_id) AS refers_to
FROM stored
