-- uses: post_texts, text_tokens
post_tokens AS (
    SELECT post_id, post_date, place, word, token FROM distinct_posts JOIN text_tokens USING (text)
)
