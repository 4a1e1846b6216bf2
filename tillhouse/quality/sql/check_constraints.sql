WITH
versions AS (SELECT * FROM order_history),
{{judged}},
counts AS (
    SELECT rule_name, (SELECT count(*) FROM judged WHERE list_contains(broken, rule_name))
        AS violations
    FROM rule_names
    UNION ALL
    SELECT 'primary_key', count(*) FROM judged
    WHERE row_id IN (SELECT row_id FROM judged WHERE NOT is_latest)
    UNION ALL
    SELECT 'text_length', count(*) FROM judged
    WHERE list_bool_or([
        length(order_id) > 20, length(ship_mode) > 50, length(customer_id) > 20,
        length(customer_name) > 200, length(segment) > 50, length(country) > 100,
        length(city) > 100, length(state) > 100, length(region) > 50, length(product_id) > 30,
        length(category) > 50, length(sub_category) > 50, length(product_name) > 500
    ])
)
SELECT *, (SELECT count(*) FROM judged) AS rows_checked, violations = 0 AS passed FROM counts
