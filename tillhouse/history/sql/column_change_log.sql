WITH
as_text AS (
    SELECT bronze_id, row_id, COLUMNS(* EXCLUDE (bronze_id, row_id, bronze_load_date))::VARCHAR
    FROM order_history
),
cells AS (
    FROM as_text
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (bronze_id, row_id))))
)
SELECT bronze_id, column_name, row_id, lag(bronze_id) OVER in_turn AS previous_bronze_id,
    lag(cell) OVER in_turn AS old_value, cell AS new_value
FROM cells
WINDOW in_turn AS (PARTITION BY row_id, column_name ORDER BY bronze_id)
QUALIFY previous_bronze_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
