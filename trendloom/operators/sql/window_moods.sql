-- uses: hashtag_uses
window_moods AS (
    SELECT
        time_bucket(INTERVAL 5 SECOND, record_ts) AS window_start,
        time_bucket(INTERVAL 5 SECOND, record_ts) + INTERVAL 5 SECOND AS window_end,
        hashtag,
        avg(polarity) AS avg_polarity,
        count(*) AS n_messages
    FROM hashtag_uses
    WHERE window_end <= (SELECT max(record_ts) - INTERVAL 5 SECOND FROM hashtag_uses)
    GROUP BY ALL
)
