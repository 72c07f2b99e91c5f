-- uses: hashtag_uses
SELECT
    hashtag,
    count(*) AS n_messages,
    avg(polarity) AS avg_polarity,
    min(record_ts) AS first_seen,
    max(record_ts) AS last_seen
FROM hashtag_uses
GROUP BY hashtag
