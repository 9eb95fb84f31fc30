-- Marks the rows of a table `clicks`, taken by pair in (era, ts, seq) order.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY era, ts, seq) AS n FROM clicks
), periods AS (
    SELECT user_id, ad_id, n AS opener, ts AS period_start FROM numbered WHERE n = 1
    UNION ALL
    SELECT user_id, ad_id, min(n), arg_min(ts, n)
    FROM periods JOIN numbered USING (user_id, ad_id)
    WHERE n > opener AND ts >= period_start + INTERVAL 24 HOUR
    GROUP BY user_id, ad_id
)
SELECT numbered.* EXCLUDE (n), period_start,
    CASE WHEN n - opener < 100 THEN 'accepted' WHEN n - opener = 100 THEN 'warned' ELSE 'dropped' END AS status
FROM numbered
ASOF JOIN periods ON numbered.user_id = periods.user_id AND numbered.ad_id = periods.ad_id AND n >= opener
