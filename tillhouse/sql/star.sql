{{enriched}},
-- The dimensions, and each line once per combination of members that share its natural keys.
customers AS (
    SELECT rank() OVER (ORDER BY customer_id, customer_name, segment) AS customer_key,
        customer_id, customer_name, segment
    FROM silver
    GROUP BY customer_id, customer_name, segment
),
products AS (
    SELECT rank() OVER (ORDER BY product_id, category, sub_category, product_name) AS product_key,
        product_id, category, sub_category, product_name
    FROM silver
    GROUP BY product_id, category, sub_category, product_name
),
locations AS (
    SELECT rank() OVER (ORDER BY country, state, city, postal_code NULLS FIRST, region)
            AS location_key,
        country, state, city, postal_code, region
    FROM silver
    GROUP BY country, state, city, postal_code, region
),
facts AS (
    SELECT line.* EXCLUDE (customer_name, segment, category, sub_category, product_name, region),
        c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id), l.location_key, l.region,
        year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month"
    FROM silver AS line
    JOIN customers AS c ON c.customer_id = line.customer_id
    JOIN products AS p ON p.product_id = line.product_id
    JOIN locations AS l ON (l.country, l.state, l.city) = (line.country, line.state, line.city)
        AND l.postal_code IS NOT DISTINCT FROM line.postal_code
),
fact_rows AS (
    SELECT row_id AS sales_key, order_id AS order_number, ship_mode,
        customer_key, product_key, location_key,
        strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
        strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key,
        sales, quantity, discount, profit, profit_margin, shipping_delay_days, is_loss_making
    FROM facts
)
