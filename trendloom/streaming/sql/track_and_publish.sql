-- uses: post_texts, text_terms
SELECT
    post_id,
    make_timestamp(epoch_us(posted_at)) AS record_ts,
    created_at, text,
    nullif(list_filter(hashtags, lambda tag: tag IS NOT NULL), []) AS hashtags
FROM posts
WHERE text IN (SELECT text FROM text_terms)
