-- uses: vocabulary
SELECT post_id, term_index, token, count(*) AS token_count
FROM post_tokens JOIN vocabulary USING (token)
GROUP BY ALL
