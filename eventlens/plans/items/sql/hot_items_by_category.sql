SELECT window_start, category_id,
    row_number() OVER (PARTITION BY window_start, category_id ORDER BY cnt DESC, item_id) AS rank,
    item_id, cnt,
    cnt / sum(cnt) OVER (PARTITION BY window_start, category_id) AS view_share
FROM (
    SELECT date_trunc('hour', ts) AS window_start, category_id, item_id, count(*) AS cnt
    FROM ${stored_views}
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
