WITH
versions AS (SELECT * FROM order_history WHERE bronze_load_date <= TIMESTAMP '2025-07-01'),
{{cleansed}}
SELECT * EXCLUDE (bronze_id), bronze_id,
    row_id IN (SELECT row_id FROM order_history ANTI JOIN versions USING (bronze_id))
        AS revised_later
FROM current_versions
