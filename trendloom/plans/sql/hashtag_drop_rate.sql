-- uses: messages
SELECT
    date_trunc('minute', record_ts) AS minute_start,
    count(*) AS n_records,
    count(*) FILTER (text IS NULL) AS n_no_text,
    count(text) FILTER (hashtags IS NULL) AS n_no_hashtags,
    count(text) FILTER (hashtags IS NOT NULL AND created_at IS NULL) AS n_no_created_at,
    count(text) FILTER (hashtags IS NOT NULL AND created_at IS NOT NULL) AS n_kept,
    1 - n_kept / n_records AS drop_rate
FROM messages
GROUP BY minute_start
