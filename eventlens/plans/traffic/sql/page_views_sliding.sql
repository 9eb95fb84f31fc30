WITH views AS ${stored_views}
SELECT * FROM ${sliding_view_counts}
