WITH
versions AS (SELECT * FROM order_history),
{{judged}}
SELECT row_id, bronze_id, order_id, sales, array_to_string(broken, ',') AS broken_rules,
    row_id IN (SELECT row_id FROM judged WHERE is_valid) AS had_valid_version
FROM judged
WHERE is_latest AND NOT is_valid
