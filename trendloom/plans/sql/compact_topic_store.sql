-- uses: stored_topics
WITH winners AS (
    SELECT window_start, run_id, batch_id
    FROM stored_topics
    QUALIFY row_id = max(row_id) OVER (PARTITION BY window_start)
)
SELECT window_start, window_end, token, row_id, run_id, batch_id, token_count, topic
FROM stored_topics JOIN winners USING (window_start, run_id, batch_id)
WHERE token IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY window_start, token)
