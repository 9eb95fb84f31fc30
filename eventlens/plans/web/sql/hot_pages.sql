SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, page) AS rank,
    page, cnt, addresses
FROM (
    SELECT date_trunc('hour', ts) AS window_start, page, count(*) AS cnt, count(DISTINCT ip) AS addresses
    FROM ${page_requests}
    WHERE method = 'GET'
    GROUP BY ALL
)
QUALIFY rank <= 5
