-- uses: post_tokens
SELECT post_id, coalesce(words, []) AS words, coalesce(tokens, []) AS tokens
FROM distinct_posts
LEFT JOIN (
    SELECT post_id, list(word ORDER BY place) AS words, list(token ORDER BY place) AS tokens
    FROM post_tokens
    GROUP BY post_id
) USING (post_id)
WHERE text IS NOT NULL
