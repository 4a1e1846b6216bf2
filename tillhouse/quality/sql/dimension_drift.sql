WITH
used AS (
    SELECT 'customer' AS dimension, [customer_id] AS parts, [customer_name, segment] AS description,
        sales
    FROM order_lines
    UNION ALL
    SELECT 'product', [product_id], [category, sub_category, product_name], sales FROM order_lines
    UNION ALL
    SELECT 'location', [country, state, city, concat(postal_code)], [region], sales FROM order_lines
),
kept AS (
    SELECT 'customer' AS dimension, [customer_id] AS parts, [customer_name, segment] AS description
    FROM stored_customers
    UNION ALL
    SELECT 'product', [product_id], [category, sub_category, product_name] FROM stored_products
    UNION ALL
    SELECT 'location', [country, state, city, concat(postal_code)], [region] FROM stored_locations
),
used_keys AS (
    SELECT dimension, parts, list(description) AS seen, count(*) AS lines, sum(sales) AS sales
    FROM used
    GROUP BY ALL
),
kept_keys AS (SELECT dimension, parts, list(description) AS known FROM kept GROUP BY ALL)
SELECT dimension,
    CASE WHEN known IS NULL THEN 'missing' WHEN seen IS NULL THEN 'unused'
        WHEN list_has_all(known, seen) THEN 'current' ELSE 'outdated' END AS status,
    count(*) AS natural_keys, coalesce(sum(lines), 0)::BIGINT AS line_items,
    coalesce(sum(sales), 0)::DECIMAL(28, 4) AS total_sales
FROM used_keys FULL JOIN kept_keys USING (dimension, parts)
GROUP BY ALL
