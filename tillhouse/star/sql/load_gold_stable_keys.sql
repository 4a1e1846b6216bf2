WITH
customers AS (
    SELECT (customer_id, customer_name, segment) AS member, min(customer_key) AS customer_key
    FROM stored_customers
    GROUP BY ALL
    UNION ALL
    SELECT (customer_id, customer_name, segment),
        (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
            + rank() OVER (ORDER BY customer_id, customer_name, segment)
    FROM (
        SELECT customer_id, customer_name, segment FROM order_lines
        EXCEPT SELECT * EXCLUDE (customer_key) FROM stored_customers
    )
),
products AS (
    SELECT (product_id, category, sub_category, product_name) AS member,
        min(product_key) AS product_key
    FROM stored_products
    GROUP BY ALL
    UNION ALL
    SELECT (product_id, category, sub_category, product_name),
        (SELECT coalesce(max(product_key), 0) FROM stored_products)
            + rank() OVER (ORDER BY product_id, category, sub_category, product_name)
    FROM (
        SELECT product_id, category, sub_category, product_name FROM order_lines
        EXCEPT SELECT * EXCLUDE (product_key) FROM stored_products
    )
),
locations AS (
    SELECT (country, state, city, postal_code, region) AS member, min(location_key) AS location_key
    FROM stored_locations
    GROUP BY ALL
    UNION ALL
    SELECT (country, state, city, postal_code, region),
        (SELECT coalesce(max(location_key), 0) FROM stored_locations)
            + rank() OVER (ORDER BY country, state, city, postal_code NULLS FIRST, region)
    FROM (
        SELECT country, state, city, postal_code, region FROM order_lines
        EXCEPT SELECT * EXCLUDE (location_key) FROM stored_locations
    )
)
SELECT row_id AS sales_key, customer_key, product_key, location_key, sales, profit
FROM order_lines
JOIN customers ON customers.member IS NOT DISTINCT FROM (customer_id, customer_name, segment)
JOIN products
    ON products.member IS NOT DISTINCT FROM (product_id, category, sub_category, product_name)
JOIN locations ON locations.member IS NOT DISTINCT FROM (country, state, city, postal_code, region)
