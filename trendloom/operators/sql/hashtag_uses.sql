-- uses: message_texts, text_scores
hashtag_uses AS (
    SELECT record_ts, appended_at, unnest(hashtags) AS hashtag, polarity, subjectivity
    FROM messages JOIN text_scores USING (text)
    WHERE created_at IS NOT NULL
)
