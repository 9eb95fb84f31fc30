SELECT user_id, ad_id, min(ts) OVER pair AS first_ts, seq AS warned_seq, ts AS warned_ts,
    max(ts) OVER pair AS last_ts, count(*) OVER pair AS total_clicks, total_clicks - 100 AS rejected_clicks
FROM ${stored_clicks}
WINDOW pair AS (PARTITION BY user_id, ad_id)
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY ts, seq) = 101
