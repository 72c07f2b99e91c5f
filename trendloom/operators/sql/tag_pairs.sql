-- uses: post_tags
tag_totals AS (SELECT tag, count(*) AS n FROM post_tags GROUP BY tag),
tag_pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, ta.n AS n_a, tb.n AS n_b
    FROM post_tags a
    JOIN post_tags b ON a.post_id = b.post_id AND a.tag < b.tag
    JOIN tag_totals ta ON ta.tag = a.tag
    JOIN tag_totals tb ON tb.tag = b.tag
    GROUP BY ALL
    HAVING count(*) >= 3
)
