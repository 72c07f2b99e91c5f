WITH arrivals AS (
    SELECT
        partition_id,
        max(epoch_us(record_ts)) OVER (
            ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - epoch_us(record_ts) AS lateness
    FROM message_log
)
SELECT
    partition_id, delay_seconds,
    count(*) AS n_records,
    count(*) FILTER (lateness > delay_seconds * 1000000) AS n_late,
    n_late / n_records AS late_share
FROM (SELECT *, unnest([0, 5, 20, 60, 300]) AS delay_seconds FROM arrivals)
GROUP BY partition_id, delay_seconds
