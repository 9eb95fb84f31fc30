-- Finds the bursts in a table `logins`: what each failure would lead to if it opened one, then those that do.
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT user_id, ts, event_type = 'fail' AS failed, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n
    FROM logins
    WHERE event_type IN ('fail', 'success')
), possible AS (
    SELECT user_id, opener.n, opener.ts AS first_ts, max(joiner.ts) AS last_ts, count(*) AS failures,
        bool_and(joiner.failed) AS closes,
        coalesce(min(joiner.n) FILTER (NOT joiner.failed), max(joiner.n)) AS last_n
    FROM attempts AS opener JOIN attempts AS joiner USING (user_id)
    WHERE opener.failed AND joiner.n >= opener.n AND joiner.ts <= opener.ts + INTERVAL 2 SECOND
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT this.*, later.n AS next_n
    FROM possible AS this
    ASOF LEFT JOIN possible AS later ON this.user_id = later.user_id AND this.last_n < later.n
), opened AS (
    SELECT user_id, min(n) AS n FROM linked GROUP BY user_id
    UNION ALL
    SELECT user_id, next_n FROM opened JOIN linked USING (user_id, n)
)
SELECT user_id, first_ts, last_ts, failures
FROM opened JOIN linked USING (user_id, n)
WHERE closes AND failures >= 2
