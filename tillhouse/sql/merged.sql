versions AS (SELECT * FROM order_history),
{{cleansed}},
-- The order lines after the history is applied to them.
merged AS (
    SELECT * FROM order_lines WHERE row_id NOT IN (SELECT row_id FROM order_history)
    UNION ALL
    SELECT * FROM lines
)
