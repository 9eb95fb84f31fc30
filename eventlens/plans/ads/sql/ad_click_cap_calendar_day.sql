SELECT * EXCLUDE (n), CASE WHEN n <= 100 THEN 'accepted' WHEN n = 101 THEN 'warned' ELSE 'dropped' END AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts, seq) AS n
    FROM ${stored_clicks}
)
