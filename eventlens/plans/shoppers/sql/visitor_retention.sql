WITH views AS ${stored_views}, cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_date, count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_users
    FROM views
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM views JOIN cohorts USING (user_id)
GROUP BY cohort_date, day_offset, cohort_users
