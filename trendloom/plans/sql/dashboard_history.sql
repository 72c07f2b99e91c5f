-- uses: stored_moods
WITH shown AS (
    SELECT as_of, hashtag, avg_polarity AS polarity
    FROM (SELECT DISTINCT date_trunc('minute', stored_at) + INTERVAL 1 MINUTE AS as_of FROM stored_moods)
    JOIN stored_moods ON stored_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY row_id DESC) <= 60
)
SELECT as_of, hashtag, count(*) AS n_rows, avg(polarity) AS avg_polarity, sum(polarity) AS sum_polarity
FROM shown
GROUP BY ALL
