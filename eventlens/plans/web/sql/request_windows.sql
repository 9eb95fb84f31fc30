-- Each request in each of its 120 windows, with the latest time that had arrived before it.
SELECT seq, url, ts, clock, time_bucket(INTERVAL 5 SECOND, ts) + to_seconds(5 * step) AS window_end,
    coalesce(clock >= window_end + INTERVAL 61 SECOND, false) AS missed
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM ${valid_requests}
), generate_series(1, 120) AS steps (step)
