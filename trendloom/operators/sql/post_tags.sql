-- uses: distinct_posts
post_spellings AS (
    SELECT DISTINCT post_id, spelling, lower(spelling) AS tag
    FROM (SELECT post_id, unnest(hashtags) AS spelling FROM distinct_posts)
    WHERE spelling <> ''
),
post_tags AS (
    SELECT * FROM (SELECT DISTINCT post_id, tag FROM post_spellings) JOIN distinct_posts USING (post_id)
)
