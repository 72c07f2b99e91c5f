-- uses: post_texts, text_scores
WITH RECURSIVE linked AS (
    SELECT post.post_id, post.user_id, polarity, parent.post_id AS parent_id
    FROM distinct_posts post
    LEFT JOIN text_scores USING (text)
    LEFT JOIN distinct_posts parent ON parent.post_id = post.reply_to AND parent.post_id < post.post_id
),
threads AS (
    SELECT post_id AS root_id, polarity AS root_polarity, 0 AS steps, * FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT root_id, root_polarity, steps + 1, linked.* FROM threads JOIN linked ON linked.parent_id = threads.post_id
)
SELECT
    root_id,
    count(*) AS n_replies,
    max(steps) AS depth,
    count(DISTINCT user_id) AS n_authors,
    root_polarity,
    avg(polarity) AS avg_reply_polarity
FROM threads
WHERE steps > 0
GROUP BY ALL
