WITH
versions AS (SELECT * FROM order_history),
{{judged}}
SELECT bronze_id, row_id, (row_number() OVER in_turn)::INTEGER AS version_no,
    bronze_load_date AS valid_from, lead(bronze_load_date) OVER in_turn AS valid_to,
    is_latest AS is_current, is_valid AS passes_rules
FROM judged
WINDOW in_turn AS (PARTITION BY row_id ORDER BY bronze_id)
