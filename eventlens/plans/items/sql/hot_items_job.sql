WITH views AS (SELECT * FROM ${valid_behavior} WHERE behavior = 'pv')
SELECT * FROM ${top_items}
