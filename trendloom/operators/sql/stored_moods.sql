stored_moods AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(stored_at)) AS stored_at,
        make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(window_end)) AS window_end
    )
    FROM sentiment_store
)
