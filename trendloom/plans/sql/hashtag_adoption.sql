-- uses: post_tags
WITH days AS (
    SELECT tag, post_date, count(DISTINCT user_id) AS n_authors FROM post_tags GROUP BY ALL
),
adopters AS (
    SELECT tag, user_id, min(post_date) AS since FROM post_tags WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT
    days.tag, post_date, n_authors,
    count(*) FILTER (since = post_date) AS n_new_authors,
    count(*) AS n_authors_so_far
FROM days JOIN adopters ON adopters.tag = days.tag AND since <= post_date
WHERE n_authors > 0
GROUP BY ALL
