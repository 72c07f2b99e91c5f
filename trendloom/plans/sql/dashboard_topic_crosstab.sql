SELECT
    token,
    (sum(token_count) FILTER (topic = 1))::BIGINT AS topic_1,
    (sum(token_count) FILTER (topic = 2))::BIGINT AS topic_2,
    (sum(token_count) FILTER (topic = 3))::BIGINT AS topic_3
FROM (SELECT * FROM topic_store ORDER BY row_id DESC LIMIT 60)
GROUP BY token
