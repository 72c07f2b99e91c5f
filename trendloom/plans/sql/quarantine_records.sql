-- uses: messages
SELECT
    partition_id, record_offset, record_ts,
    CASE
        WHEN payload IS NULL OR regexp_full_match(try(decode(payload)), '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(body ->> '$.limit', body ->> '$.delete') IS NOT NULL THEN 'notice'
        ELSE 'no_text'
    END AS reason,
    octet_length(payload) AS n_bytes
FROM messages
WHERE text IS NULL
