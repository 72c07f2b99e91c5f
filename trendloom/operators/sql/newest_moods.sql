-- uses: stored_moods
newest_moods AS (
    SELECT
        window_start, window_end, hashtag, row_id, run_id, avg_polarity, n_messages,
        count(*) OVER (PARTITION BY window_start, hashtag) AS n_versions
    FROM stored_moods
    WHERE hashtag IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY window_start, hashtag)
)
