-- uses: post_tokens, post_tags
WITH tags AS (
    SELECT post_id, tag, count(*) OVER (PARTITION BY tag) AS n_tag FROM post_tags WHERE text IS NOT NULL
),
tokens AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n_token FROM (SELECT DISTINCT post_id, token FROM post_tokens)
),
pairs AS (
    SELECT
        tag, token, count(*) AS n_both,
        count(*) * ln(count(*) * (SELECT count(text) FROM distinct_posts) / (n_tag * n_token)) AS score
    FROM tags JOIN tokens USING (post_id)
    GROUP BY tag, token, n_tag, n_token
)
SELECT
    tag,
    row_number() OVER (PARTITION BY tag ORDER BY round(score, 9) DESC, token)::INT AS place,
    token, n_both, score
FROM pairs
WHERE n_both >= 3 AND score > 0
QUALIFY place <= 10
