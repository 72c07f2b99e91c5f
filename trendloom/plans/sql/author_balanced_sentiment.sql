-- uses: scored_tags
SELECT
    tag,
    sum(n)::BIGINT AS n_posts,
    count(*) AS n_authors,
    sum(n * mood) / sum(n) AS avg_polarity,
    avg(mood) AS balanced_polarity,
    first(user_id ORDER BY n DESC, user_id) AS top_user_id,
    max(n) / sum(n) AS top_share
FROM (
    SELECT tag, user_id, count(*) AS n, avg(polarity) AS mood
    FROM scored_tags
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY tag
