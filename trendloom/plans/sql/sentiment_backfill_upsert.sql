-- uses: post_texts, text_scores, newest_moods
WITH fresh AS (
    SELECT time_bucket(INTERVAL 5 SECOND, posted_at) AS window_start, hashtag, avg(polarity) AS mood, count(*) AS n
    FROM (SELECT *, unnest(hashtags) AS hashtag FROM distinct_posts JOIN text_scores USING (text))
    WHERE created_at IS NOT NULL AND hashtag IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start, hashtag,
    if(n IS NULL, avg_polarity, mood) AS avg_polarity,
    coalesce(n, n_messages) AS n_messages,
    CASE WHEN n IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM newest_moods FULL JOIN fresh USING (window_start, hashtag)
