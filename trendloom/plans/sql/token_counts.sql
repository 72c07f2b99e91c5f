-- uses: post_tokens
SELECT token, count(*) AS token_count, count(DISTINCT post_id) AS n_documents
FROM post_tokens
GROUP BY token
