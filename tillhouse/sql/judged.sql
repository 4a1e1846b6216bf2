-- From `versions`: each version with the rules that it breaks.
checked AS (
    SELECT *,
        bronze_id = max(bronze_id) OVER (PARTITION BY row_id) AS is_latest,
        list_filter([
            CASE WHEN list_count([
                row_id::VARCHAR, order_id, order_date::VARCHAR, ship_date::VARCHAR, ship_mode,
                customer_id, customer_name, segment, country, city, state, region, product_id,
                category, sub_category, product_name, sales::VARCHAR, quantity::VARCHAR,
                discount::VARCHAR, profit::VARCHAR
            ]) < 20 THEN 'not_null' END,
            CASE WHEN ship_date < order_date THEN 'ship_after_order' END,
            CASE WHEN rtrim(ship_mode, ' ')
                NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')
                THEN 'known_ship_mode' END,
            CASE WHEN rtrim(segment, ' ') NOT IN ('Consumer', 'Corporate', 'Home Office')
                THEN 'known_segment' END,
            CASE WHEN rtrim(category, ' ') NOT IN ('Office Supplies', 'Furniture', 'Technology')
                THEN 'known_category' END,
            CASE WHEN sales <= 0 THEN 'positive_sales' END,
            CASE WHEN quantity <= 0 THEN 'positive_quantity' END,
            CASE WHEN discount < 0 OR discount > 1 THEN 'discount_range' END,
            CASE WHEN abs((profit::DECIMAL(28, 4) * 10000)::HUGEINT * 100000
                // nullif(sales::DECIMAL(28, 4) * 10000, 0)::HUGEINT) >= 9999999995
                THEN 'margin_fits' END,
            CASE WHEN ship_date - order_date > 32767 THEN 'delay_fits' END
        ], lambda name: name IS NOT NULL) AS broken
    FROM versions
),
judged AS (SELECT *, len(broken) = 0 AS is_valid FROM checked),
rule_names AS (
    SELECT unnest([
        'not_null', 'ship_after_order', 'known_ship_mode', 'known_segment', 'known_category',
        'positive_sales', 'positive_quantity', 'discount_range', 'margin_fits', 'delay_fits'
    ]) AS rule_name
)
