WITH
staged AS (SELECT * FROM staged_orders),
history AS (SELECT * FROM order_history),
{{appended}}
SELECT * FROM appended
