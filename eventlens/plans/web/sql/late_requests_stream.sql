SELECT seq, url, ts, date_diff('second', ts, clock) AS seconds_behind, count(*) AS windows_missed
FROM ${request_windows}
WHERE missed
GROUP BY ALL
