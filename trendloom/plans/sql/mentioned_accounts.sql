-- uses: post_texts, text_scores
WITH mentions AS (
    SELECT DISTINCT
        post_id,
        lower(unnest(regexp_extract_all(text, '\B@[A-Za-z][A-Za-z0-9_-]+'))) AS account,
        lower(regexp_extract(text, '^RT (@[A-Za-z0-9_-]+)', 1)) AS reposted
    FROM posts
)
SELECT
    account,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors,
    count(*) FILTER (account = reposted) AS n_reposts,
    avg(polarity) AS avg_polarity
FROM mentions JOIN distinct_posts USING (post_id) JOIN text_scores USING (text)
GROUP BY account
