SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank, url, cnt
FROM (SELECT window_end, url, count(*) AS cnt FROM ${request_windows} GROUP BY ALL)
QUALIFY rank <= 5
