-- uses: post_tokens, listed_tokens, text_scores
WITH main_topics AS (
    SELECT post_id, topic
    FROM post_tokens JOIN listed_tokens USING (token)
    GROUP BY post_id, topic
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, topic) = 1
)
SELECT
    post_date, topic,
    count(*) AS n_posts,
    count(*) / sum(count(*)) OVER (PARTITION BY post_date) AS share,
    avg(polarity) AS avg_polarity
FROM distinct_posts JOIN text_scores USING (text) LEFT JOIN main_topics USING (post_id)
GROUP BY post_date, topic
