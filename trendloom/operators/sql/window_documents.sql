-- uses: messages
window_documents AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, text, created_at, count(*) AS n_copies
    FROM (
        SELECT *, time_bucket(INTERVAL 20 SECOND, record_ts) - to_seconds(unnest([0, 20, 40])) AS window_start
        FROM messages
        WHERE text IS NOT NULL
    )
    WHERE window_end <= (SELECT max(record_ts) - INTERVAL 1 MINUTE FROM messages WHERE text IS NOT NULL)
    GROUP BY ALL
)
