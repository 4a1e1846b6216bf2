WITH
versions AS (SELECT * FROM order_history),
{{cleansed}},
{{enriched}}
SELECT * FROM silver
