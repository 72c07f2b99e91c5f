-- uses: stored_moods, stored_topics
WITH moods AS (
    SELECT run_id, window_end, count(*) AS n, avg(avg_polarity) AS avg_polarity FROM stored_moods GROUP BY ALL
),
topics AS (SELECT run_id, window_end, count(*) AS n FROM stored_topics GROUP BY ALL),
leaders AS (
    SELECT run_id, window_end, token, token_count
    FROM stored_topics
    WHERE token IS NOT NULL AND token_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, window_end ORDER BY token_count DESC, token) = 1
)
SELECT
    run_id, window_end,
    CASE WHEN topics.n IS NULL THEN 'sentiment' WHEN moods.n IS NULL THEN 'topics' ELSE 'both' END AS side,
    coalesce(moods.n, 0) AS n_sentiment_rows,
    coalesce(topics.n, 0) AS n_topic_rows,
    avg_polarity,
    token AS top_token,
    token_count AS top_token_count
FROM moods FULL JOIN topics USING (run_id, window_end) LEFT JOIN leaders USING (run_id, window_end)
