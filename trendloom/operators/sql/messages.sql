decoded_records AS (
    SELECT
        partition_id, record_offset, payload,
        make_timestamp(epoch_us(record_ts)) AS record_ts,
        make_timestamp(epoch_us(appended_at)) AS appended_at,
        try_cast(try(decode(payload)) AS JSON) AS body
    FROM message_log
),
extended_records AS (
    SELECT *, try_cast(body ->> '$.extended_tweet' AS JSON) AS extended FROM decoded_records
),
messages AS (
    SELECT
        *,
        try_cast(body ->> '$.id' AS BIGINT) AS message_id,
        body ->> '$.created_at' AS created_at,
        body ->> '$.text' AS text,
        nullif(list_filter(extended ->> '$.entities.hashtags[*].text', lambda t: t IS NOT NULL), [])
            AS hashtags
    FROM extended_records
)
