WITH
staged AS (SELECT * FROM staged_orders),
history AS (SELECT * FROM order_history WHERE false),
{{appended}},
{{judged}}
SELECT bronze_id, batch_no, row_id, sales, profit, is_latest AND is_valid AS in_silver FROM judged
