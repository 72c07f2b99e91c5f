-- uses: messages
WITH kept AS (
    SELECT message_id, try_cast(body ->> '$.retweeted_status.id' AS BIGINT) AS reposted, epoch_us(record_ts) AS seen_at
    FROM messages
    WHERE message_id IS NOT NULL AND text IS NOT NULL
)
SELECT
    original.message_id,
    count(DISTINCT repost.message_id) AS n_reposts,
    min(repost.seen_at - original.seen_at) // 1000 AS first_delay_ms
FROM kept original
JOIN kept repost
    ON repost.reposted = original.message_id AND repost.seen_at - original.seen_at BETWEEN 0 AND 60000000
WHERE original.reposted IS NULL
GROUP BY original.message_id
