WITH clicks AS (SELECT *, 0 AS era FROM ${valid_ad_clicks}), marked AS ${rolling_cap}
SELECT * FROM ${ranked_provinces}
