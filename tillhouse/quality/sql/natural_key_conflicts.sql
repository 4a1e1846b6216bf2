WITH
described AS (
    SELECT 'customer' AS dimension, [customer_id] AS parts, [customer_name, segment] AS description,
        sales
    FROM order_lines
    UNION ALL
    SELECT 'product', [product_id], [category, sub_category, product_name], sales FROM order_lines
    UNION ALL
    SELECT 'location', [country, state, city, coalesce(postal_code::VARCHAR, '')], [region], sales
    FROM order_lines
)
SELECT dimension, array_to_string(parts, '|') AS natural_key,
    count(DISTINCT description) AS descriptions, count(*) AS line_items,
    sum(sales)::DECIMAL(28, 4) AS total_sales
FROM described
GROUP BY dimension, parts
HAVING descriptions > 1
