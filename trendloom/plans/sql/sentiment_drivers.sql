-- uses: scored_tags
WITH parts AS (
    SELECT tag, term, count(*) AS n_hits, sum(hit.polarity / post.n_hits / post.tag_posts) AS contribution
    FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts FROM scored_tags) post
    JOIN text_hits hit USING (text)
    WHERE tag_posts >= 3
    GROUP BY tag, term
)
SELECT
    tag,
    row_number() OVER (PARTITION BY tag ORDER BY round(abs(contribution), 9) DESC, term)::INT AS place,
    term, n_hits, contribution
FROM parts
QUALIFY place <= 10
