{{judged}},
-- The valid latest versions, trimmed.
current_versions AS (
    SELECT bronze_id,
        row_id, trim(order_id, ' ') AS order_id, order_date, ship_date,
        trim(ship_mode, ' ') AS ship_mode, trim(customer_id, ' ') AS customer_id,
        trim(customer_name, ' ') AS customer_name, trim(segment, ' ') AS segment,
        trim(country, ' ') AS country, trim(city, ' ') AS city, trim(state, ' ') AS state,
        postal_code, trim(region, ' ') AS region, trim(product_id, ' ') AS product_id,
        trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
        trim(product_name, ' ') AS product_name, sales, quantity, discount, profit
    FROM judged
    WHERE is_latest AND is_valid
),
lines AS (SELECT * EXCLUDE (bronze_id) FROM current_versions)
