WITH views AS (SELECT * FROM ${stored_views} WHERE item_id IS NOT NULL)
SELECT * FROM ${top_items}
