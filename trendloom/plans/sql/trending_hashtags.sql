-- uses: post_tags
WITH hourly AS (
    SELECT tag, date_trunc('hour', posted_at) AS hour_start, count(*) AS n_posts FROM post_tags GROUP BY ALL
),
compared AS (
    SELECT latest.*, coalesce(sum(earlier.n_posts), 0)::BIGINT AS n_before
    FROM hourly latest
    LEFT JOIN hourly earlier ON earlier.tag = latest.tag
        AND earlier.hour_start >= latest.hour_start - INTERVAL 24 HOUR
        AND earlier.hour_start < latest.hour_start
    WHERE latest.n_posts >= 3
    GROUP BY ALL
)
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY n_posts / (n_before + 24) DESC, tag)::INT AS place,
    tag, n_posts, n_before,
    24 * n_posts / (n_before + 24) AS score
FROM compared
QUALIFY place <= 10
