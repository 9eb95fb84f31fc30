WITH visits AS (FROM behavior_events)
SELECT date_trunc('hour', ts) AS window_start, bits,
    count(DISTINCT slot % bits) AS bitmap_uv,
    count(DISTINCT user_id) AS exact_uv,
    exact_uv - bitmap_uv AS undercount
FROM ${visitor_slots}, unnest([64, 4096, 1048576, 134217728, 536870912]::BIGINT[]) AS sizes (bits)
GROUP BY window_start, bits
