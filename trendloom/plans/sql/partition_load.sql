WITH busiest_keys AS (
    SELECT partition_id, max(n) AS n
    FROM (SELECT partition_id, record_key, count(record_key) AS n FROM message_log GROUP BY ALL)
    GROUP BY partition_id
)
SELECT
    partition_id,
    count(*) AS n_records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
    count(DISTINCT record_key) AS n_keys,
    any_value(n) / count(*) AS top_key_share,
    count(*) / (SELECT count(*) FROM message_log) AS share
FROM message_log JOIN busiest_keys USING (partition_id)
GROUP BY partition_id
