SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    -- Five hex digits make four base32 digits.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + place // 4 * 5, 5))::INT >> (15 - place % 4 * 5)) & 31)
        ]
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to
FROM (
    SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
