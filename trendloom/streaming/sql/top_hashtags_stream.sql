-- uses: window_moods
SELECT
    window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY round(avg_polarity, 9) DESC, hashtag)::INT AS place,
    hashtag, avg_polarity, n_messages
FROM window_moods
QUALIFY place <= 10
