-- uses: stored_topics
WITH neighbours AS (
    SELECT *, lag(window_start) OVER run AS previous_start, lag(words) OVER run AS previous_words
    FROM (
        SELECT run_id, window_start, list(DISTINCT token) AS words
        FROM stored_topics
        WHERE token IS NOT NULL
        GROUP BY ALL
    )
    WINDOW run AS (PARTITION BY run_id ORDER BY window_start)
)
SELECT
    run_id, window_start, previous_start,
    len(words) AS n_tokens,
    CASE WHEN previous_start IS NOT NULL THEN len(list_intersect(words, previous_words)) END AS n_shared,
    n_shared / list_unique(words || previous_words) AS overlap
FROM neighbours
