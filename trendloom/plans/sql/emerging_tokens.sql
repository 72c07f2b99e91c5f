-- uses: post_tokens
WITH days AS (SELECT post_date, count(*) AS n FROM distinct_posts WHERE text IS NOT NULL GROUP BY ALL),
daily AS (SELECT post_date, token, count(DISTINCT post_id) AS n FROM post_tokens GROUP BY ALL)
SELECT
    today.post_date,
    row_number() OVER (
        PARTITION BY today.post_date ORDER BY (today.n + 1) / (coalesce(earlier.n, 0) + 1) DESC, today.token
    )::INT AS place,
    today.token,
    today.n AS n_posts,
    coalesce(earlier.n, 0) AS n_before,
    (n_posts + 1) / (n_before + 1) * day_before.n / this_day.n AS growth
FROM daily today
JOIN days this_day ON this_day.post_date = today.post_date
JOIN days day_before ON day_before.post_date = today.post_date - 1
LEFT JOIN daily earlier ON earlier.post_date = today.post_date - 1 AND earlier.token = today.token
WHERE today.n >= 3
QUALIFY place <= 20
