-- uses: messages
WITH lags AS (
    SELECT
        date_trunc('minute', record_ts) AS minute_start,
        CASE WHEN regexp_full_match(
            created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
        ) THEN floor(
            (epoch_us(record_ts) - epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y'))) / 1000
        )::BIGINT END AS lag_ms
    FROM messages
    WHERE text IS NOT NULL
),
sorted AS (
    SELECT minute_start, count(*) AS n_messages, count(lag_ms) AS n, list(lag_ms ORDER BY lag_ms NULLS LAST) AS lags
    FROM lags
    GROUP BY minute_start
)
SELECT
    minute_start, n_messages,
    n_messages - n AS n_unreadable,
    lags[1] AS min_lag_ms,
    lags[(n + 1) // 2] AS median_lag_ms,
    lags[(99 * n + 99) // 100] AS p99_lag_ms,
    lags[n] AS max_lag_ms
FROM sorted
