-- uses: post_tokens, listed_tokens
SELECT post_date, token, topic, count(*) AS token_count, count(DISTINCT post_id) AS n_posts
FROM post_tokens JOIN listed_tokens USING (token)
GROUP BY ALL
