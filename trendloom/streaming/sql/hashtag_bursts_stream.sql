-- uses: hashtag_uses
WITH openings AS (
    SELECT
        *,
        (record_ts <= lag(record_ts) OVER (PARTITION BY hashtag ORDER BY record_ts) + INTERVAL 20 SECOND)
            IS NOT TRUE AS opens
    FROM hashtag_uses
)
SELECT
    hashtag,
    min(record_ts) AS first_seen,
    max(record_ts) AS last_seen,
    count(*) AS n_messages,
    avg(polarity) AS avg_polarity
FROM (SELECT *, count_if(opens) OVER (PARTITION BY hashtag ORDER BY record_ts) AS burst FROM openings)
GROUP BY hashtag, burst
HAVING last_seen <= (SELECT max(record_ts) - INTERVAL 25 SECOND FROM hashtag_uses)
