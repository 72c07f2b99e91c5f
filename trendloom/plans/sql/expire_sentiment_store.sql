-- uses: newest_moods
WITH aged AS (
    SELECT
        *,
        window_start < (
            SELECT date_trunc('hour', arg_max(stored_at, row_id)) - INTERVAL 24 HOUR FROM stored_moods
        ) AS is_old
    FROM newest_moods
)
SELECT
    if(is_old, 'hour', 'window') AS grain,
    if(is_old, date_trunc('hour', window_start), window_start) AS period_start,
    hashtag,
    count(*) AS n_windows,
    count(avg_polarity) AS n_scored,
    avg(avg_polarity) AS avg_polarity,
    sum(n_messages)::BIGINT AS n_messages
FROM aged
GROUP BY ALL
