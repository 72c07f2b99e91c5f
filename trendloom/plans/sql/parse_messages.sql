-- uses: messages
SELECT partition_id, record_offset, record_ts, created_at, text, hashtags FROM messages
