-- uses: post_tokens
vocabulary AS (
    SELECT
        token,
        (row_number() OVER (ORDER BY count(*) DESC, token) - 1)::INT AS term_index,
        count(*) AS token_count,
        count(DISTINCT post_id) AS n_documents
    FROM post_tokens
    GROUP BY token
    HAVING n_documents >= 3
    QUALIFY term_index < 500
)
