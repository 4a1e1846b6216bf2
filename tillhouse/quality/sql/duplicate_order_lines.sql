WITH copies AS (
    SELECT * EXCLUDE (row_id), list_sort(list(row_id)) AS row_ids FROM order_lines GROUP BY ALL
)
SELECT unnest(row_ids[2:]) AS row_id, row_ids[1] AS original_row_id,
    order_id, product_id, sales, profit
FROM copies
