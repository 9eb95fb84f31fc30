WITH marked AS ${ad_click_cap_rolling}, flagged AS (
    SELECT *,
        (lag(rank) OVER history, lag(window_end) OVER history + INTERVAL 5 SECOND)
            IS DISTINCT FROM (rank, window_end) AS begins_run
    FROM ${ranked_provinces}
    WINDOW history AS (PARTITION BY province ORDER BY window_end)
)
SELECT province, min(window_end) AS first_window_end, max(window_end) AS last_window_end, rank,
    max(cnt) AS peak_cnt
FROM (SELECT *, sum(begins_run::INT) OVER (PARTITION BY province ORDER BY window_end) AS run FROM flagged)
GROUP BY province, rank, run
