-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM tag_pairs
    WHERE 20 * n_both >= n_a + n_b - n_both
),
reached AS (
    SELECT tag, tag AS member FROM links
    UNION
    SELECT reached.tag, other FROM reached JOIN links ON links.tag = reached.member
),
members AS (SELECT tag, min(member) AS community FROM reached GROUP BY tag)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS n_tags, n_links
FROM members JOIN (SELECT tag, count(*) AS n_links FROM links GROUP BY tag) USING (tag)
