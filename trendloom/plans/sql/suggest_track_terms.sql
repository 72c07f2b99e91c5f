-- uses: post_texts, text_terms, post_tags
WITH matches AS (
    SELECT post_id, term, count(*) OVER (PARTITION BY term) AS n_term
    FROM distinct_posts JOIN text_terms USING (text)
),
tags AS (
    SELECT tag, count(*) AS n_tag, count(*) FILTER (post_id NOT IN (SELECT post_id FROM matches)) AS n_new
    FROM post_tags
    WHERE tag NOT IN (SELECT term FROM term_names) AND '#' || tag NOT IN (SELECT term FROM term_names)
    GROUP BY tag
),
pairs AS (
    SELECT
        term, tag, count(*) AS n_both,
        count(*) * (SELECT count(*) FROM distinct_posts) / (n_term * n_tag) AS lift,
        n_new
    FROM matches JOIN post_tags USING (post_id) JOIN tags USING (tag)
    GROUP BY term, tag, n_term, n_tag, n_new
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY n_both DESC, tag)::INT AS place, tag, n_both, lift, n_new
FROM pairs
WHERE n_both >= 3 AND lift >= 1.5
QUALIFY place <= 10
