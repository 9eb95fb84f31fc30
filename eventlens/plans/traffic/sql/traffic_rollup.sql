SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ${stored_views}, unnest(['hour', 'day', 'week']) AS grains (grain)
GROUP BY ALL
