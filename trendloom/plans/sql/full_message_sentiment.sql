-- uses: message_texts, text_scores
WITH uses AS (
    SELECT 'plain' AS reading, created_at, text, unnest(hashtags) AS hashtag FROM messages
    UNION ALL
    SELECT
        'full', created_at,
        coalesce(extended ->> '$.full_text', text),
        unnest(coalesce(hashtags, body ->> '$.entities.hashtags[*].text'))
    FROM messages
)
SELECT
    hashtag,
    count(*) FILTER (reading = 'plain') AS n_plain,
    count(*) FILTER (reading = 'full') AS n_full,
    avg(polarity) FILTER (reading = 'plain') AS avg_plain,
    avg(polarity) FILTER (reading = 'full') AS avg_full
FROM uses JOIN text_scores USING (text)
WHERE created_at IS NOT NULL AND hashtag IS NOT NULL
GROUP BY hashtag
