-- uses: post_tokens
SELECT
    word,
    token AS stem,
    count(*) AS n_uses,
    row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, word) = 1 AS is_label
FROM post_tokens
GROUP BY word, token
