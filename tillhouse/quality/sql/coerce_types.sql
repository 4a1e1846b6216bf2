WITH
staged AS (SELECT * FROM staged_orders),
{{typed}}
SELECT * FROM typed
