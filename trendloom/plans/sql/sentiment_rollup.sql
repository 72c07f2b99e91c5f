-- uses: scored_tags
WITH uses AS (
    SELECT post_id, posted_at, polarity, subjectivity, tag FROM scored_tags
    UNION
    SELECT post_id, posted_at, polarity, subjectivity, NULL FROM scored_tags
)
SELECT
    grain,
    CASE grain WHEN 'hour' THEN date_trunc('hour', posted_at) WHEN 'day' THEN date_trunc('day', posted_at) END
        AS period_start,
    tag,
    count(*) AS n_posts,
    avg(polarity) AS avg_polarity,
    avg(subjectivity) AS avg_subjectivity
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM uses)
GROUP BY ALL
