-- uses: message_texts, text_tokens
WITH window_texts AS (
    SELECT DISTINCT window_seconds, time_bucket(to_seconds(window_seconds), record_ts) AS slot, text, created_at
    FROM (SELECT *, unnest([1, 5, 20, 60, 300]) AS window_seconds FROM messages WHERE text IS NOT NULL)
),
common_tokens AS (
    SELECT window_seconds, slot, token
    FROM window_texts JOIN (SELECT DISTINCT text, token FROM text_tokens) USING (text)
    GROUP BY window_seconds, slot, token
    HAVING count(*) >= 3
),
sizes AS (
    SELECT window_seconds, slot, n_documents, least(count(token), 500) AS size
    FROM (SELECT window_seconds, slot, count(*) AS n_documents FROM window_texts GROUP BY ALL)
    LEFT JOIN common_tokens USING (window_seconds, slot)
    GROUP BY window_seconds, slot, n_documents
)
SELECT
    window_seconds,
    count(*) AS n_windows,
    avg(n_documents) AS avg_documents,
    min(size) AS min_vocabulary,
    avg(size) AS avg_vocabulary,
    count(*) FILTER (size = 0) AS n_empty,
    count(*) FILTER (size >= 30) AS n_sufficient
FROM sizes
GROUP BY window_seconds
