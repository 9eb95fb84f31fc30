WITH hourly AS (
    SELECT date_trunc('hour', ts) AS window_start, item_id, count(*) AS cnt
    FROM ${stored_views}
    WHERE item_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.cnt, 0) AS prev_cnt, this.cnt - prev_cnt AS gain
    FROM hourly AS this
    LEFT JOIN hourly AS earlier
        ON earlier.item_id = this.item_id AND earlier.window_start + INTERVAL 1 HOUR = this.window_start
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, item_id) AS rank,
    item_id, cnt, prev_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
