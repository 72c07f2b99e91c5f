-- uses: stored_moods, stored_topics
WITH starts AS (
    SELECT 'sentiment' AS store, 5 AS step, run_id, window_start FROM stored_moods
    UNION
    SELECT 'topics', 20, run_id, window_start FROM stored_topics
),
gaps AS (
    SELECT
        store, step, run_id,
        lag(window_start) OVER (PARTITION BY store, run_id ORDER BY window_start) + to_seconds(step) AS gap_start,
        window_start AS gap_end
    FROM starts
)
SELECT * EXCLUDE (step), ceil((epoch_us(gap_end) - epoch_us(gap_start)) / (step * 1000000))::BIGINT AS n_missing
FROM gaps
WHERE gap_end > gap_start
