-- Five hexadecimal digits of a digest make four of its base32 letters.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) & 31),
               1
           )
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
