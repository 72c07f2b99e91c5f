-- uses: window_documents, message_texts, text_tokens
SELECT
    window_start, window_end, token,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(n) DESC, token) - 1)::INT AS term_index,
    sum(n)::BIGINT AS token_count,
    count(*) AS n_documents
FROM window_documents JOIN (SELECT text, token, count(*) AS n FROM text_tokens GROUP BY ALL) USING (text)
GROUP BY window_start, window_end, token
HAVING n_documents >= 3
QUALIFY term_index < 500
