-- uses: post_texts, text_terms, text_scores
WITH uses AS (
    SELECT *
    FROM (
        SELECT make_timestamp(epoch_us(posted_at)) AS record_ts, unnest(hashtags) AS hashtag, polarity
        FROM posts JOIN text_scores USING (text)
        WHERE created_at IS NOT NULL AND text IN (SELECT text FROM text_terms)
    )
    WHERE hashtag IS NOT NULL
),
moods AS (
    SELECT time_bucket(INTERVAL 5 SECOND, record_ts) AS window_start, hashtag, avg(polarity) AS mood, count(*) AS n
    FROM uses
    WHERE window_start <= (SELECT max(record_ts) - INTERVAL 10 SECOND FROM uses)
    GROUP BY ALL
)
SELECT
    hashtag,
    count(*) AS n_rows,
    avg(mood) AS avg_polarity,
    sum(mood) AS sum_polarity,
    sum(n)::BIGINT AS n_messages,
    (SELECT count(*) FROM moods) AS n_stored
FROM (SELECT * FROM moods ORDER BY window_start DESC, hashtag DESC LIMIT 60)
GROUP BY hashtag
