SELECT *, (sum(n_records) OVER (ORDER BY minute_start))::BIGINT AS running_total
FROM (
    SELECT
        date_trunc('minute', make_timestamp(epoch_us(record_ts))) AS minute_start,
        count(*) AS n_records,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
    FROM message_log
    GROUP BY minute_start
)
