WITH arrived AS (
    SELECT *, max(ts) OVER (ORDER BY seq) AS clock FROM ${valid_logins}
), old AS (
    WITH logins AS (FROM arrived WHERE clock <= ts + INTERVAL 6 SECOND) FROM ${failure_bursts}
), new AS (
    WITH logins AS (FROM arrived) FROM ${failure_bursts}
)
SELECT user_id, first_ts,
    CASE WHEN old.failures IS NULL THEN 'added' WHEN new.failures IS NULL THEN 'retracted' ELSE 'revised' END
        AS correction,
    old.failures AS old_failures, old.last_ts AS old_last_ts, new.failures AS new_failures, new.last_ts AS new_last_ts
FROM old FULL JOIN new USING (user_id, first_ts)
WHERE old.failures IS DISTINCT FROM new.failures OR old.last_ts IS DISTINCT FROM new.last_ts
