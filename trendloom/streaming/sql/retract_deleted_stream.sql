-- uses: message_texts, text_scores
WITH notices AS (
    SELECT try_cast(body ->> '$.delete.status.id' AS BIGINT) AS message_id
    FROM messages
    WHERE json_type(body, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
),
remaining_uses AS (
    SELECT record_ts, unnest(hashtags) AS hashtag, polarity
    FROM messages JOIN text_scores USING (text) ANTI JOIN notices USING (message_id)
    WHERE created_at IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 5 SECOND, record_ts) AS window_start,
    time_bucket(INTERVAL 5 SECOND, record_ts) + INTERVAL 5 SECOND AS window_end,
    hashtag,
    avg(polarity) AS avg_polarity,
    count(*) AS n_messages
FROM remaining_uses
GROUP BY ALL
