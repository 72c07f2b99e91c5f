-- uses: hashtag_uses
SELECT
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    hashtag,
    avg(polarity) AS avg_polarity,
    avg(subjectivity) AS avg_subjectivity,
    count(*) AS n_messages
FROM (
    SELECT *, time_bucket(INTERVAL 20 SECOND, record_ts) - to_seconds(unnest([0, 20, 40])) AS window_start
    FROM hashtag_uses
)
WHERE window_end <= (SELECT max(record_ts) - INTERVAL 1 MINUTE FROM hashtag_uses)
GROUP BY ALL
