WITH
{{facts}},
view_keys AS (
    SELECT 'dim_customer' AS view_name, list(customer_key) AS keys FROM customers
    UNION ALL SELECT 'dim_product', list(product_key) FROM products
    UNION ALL SELECT 'dim_location', list(location_key) FROM locations
    UNION ALL SELECT 'dim_date', list(DISTINCT order_date_key) FROM fact_rows
    UNION ALL SELECT 'fact_sales', list(sales_key) FROM fact_rows
)
SELECT view_name, coalesce(len(keys), 0) AS row_count,
    coalesce(list_unique(keys), 0)::BIGINT AS distinct_keys, list_max(keys) AS max_key
FROM view_keys
