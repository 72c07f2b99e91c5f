-- uses: tag_pairs
SELECT
    *,
    n_both / (n_a + n_b - n_both) AS overlap,
    n_both * (SELECT count(DISTINCT post_id) FROM post_tags) / (n_a * n_b) AS lift
FROM tag_pairs
