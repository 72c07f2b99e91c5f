-- uses: post_tags
WITH spellings AS (
    SELECT tag, first(spelling ORDER BY n DESC, spelling) AS spelling, count(*) AS n_spellings
    FROM (SELECT tag, spelling, count(*) AS n FROM post_spellings GROUP BY ALL)
    GROUP BY tag
),
reach AS (
    SELECT
        tag, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
        min(posted_at) AS first_seen, max(posted_at) AS last_seen
    FROM post_tags
    GROUP BY tag
),
activity AS (
    SELECT
        tag, count(*) AS n_active_hours,
        first(hour_start ORDER BY n DESC, hour_start) AS peak_hour, max(n) AS peak_posts
    FROM (SELECT tag, date_trunc('hour', posted_at) AS hour_start, count(*) AS n FROM post_tags GROUP BY ALL)
    GROUP BY tag
)
SELECT * FROM spellings JOIN reach USING (tag) JOIN activity USING (tag)
