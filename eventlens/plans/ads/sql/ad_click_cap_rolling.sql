WITH clicks AS (SELECT *, 0 AS era FROM ${stored_clicks})
SELECT * EXCLUDE (era) FROM ${rolling_cap}
