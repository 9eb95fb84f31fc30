SELECT *, regexp_extract(url, '^[^?#]*') AS page
FROM ${valid_requests}
WHERE NOT regexp_matches(page, '\.([jJ][sS]|[cC][sS][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG])$')
