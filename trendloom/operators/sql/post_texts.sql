-- uses: distinct_posts
texts AS (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL)
