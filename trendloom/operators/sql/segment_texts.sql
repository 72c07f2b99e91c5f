-- uses: distinct_posts
segments AS (
    SELECT post_id, generate_subscripts(pieces, 1) AS segment_no, unnest(pieces) AS text
    FROM (SELECT post_id, string_split(text, 't_end') AS pieces FROM distinct_posts)
),
texts AS (SELECT DISTINCT text FROM segments)
