-- uses: hashtag_uses
WITH on_time AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, record_ts) AS window_start
    FROM hashtag_uses
    QUALIFY (window_start + INTERVAL 10 SECOND <= max(record_ts) OVER (
        ORDER BY floor(epoch_us(appended_at) / 120000000) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT
    window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    hashtag,
    avg(polarity) AS avg_polarity,
    count(*) AS n_messages
FROM on_time
WHERE window_end <= (SELECT max(record_ts) - INTERVAL 5 SECOND FROM hashtag_uses)
GROUP BY ALL
