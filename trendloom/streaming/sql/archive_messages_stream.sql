-- uses: messages
SELECT
    message_id, partition_id, record_offset, record_ts, created_at, text, hashtags,
    count(*) OVER (PARTITION BY message_id) AS n_copies
FROM messages
WHERE message_id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY record_ts, partition_id, record_offset) = 1
