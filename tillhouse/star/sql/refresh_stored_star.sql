WITH
{{merged}},
-- Stage 0 is what the dimensions hold at first, 1 the first load and 2 the refresh.
described AS (
    SELECT 1 AS stage, * FROM order_lines
    UNION ALL BY NAME SELECT 2 AS stage, * FROM merged
    UNION ALL BY NAME SELECT 0 AS stage, * FROM stored_customers
    UNION ALL BY NAME SELECT 0 AS stage, * FROM stored_products
    UNION ALL BY NAME SELECT 0 AS stage, * FROM stored_locations
),
dated AS (
    SELECT *,
        min(stage) OVER customer AS customer_stage, min(customer_key) OVER customer AS customer_kept,
        min(stage) OVER product AS product_stage, min(product_key) OVER product AS product_kept,
        min(stage) OVER place AS place_stage, min(location_key) OVER place AS place_kept
    FROM described
    WINDOW customer AS (PARTITION BY customer_id, customer_name, segment),
        product AS (PARTITION BY product_id, category, sub_category, product_name),
        place AS (PARTITION BY country, state, city, postal_code, region)
),
keyed AS (
    SELECT * REPLACE (
        coalesce(customer_kept, (SELECT coalesce(max(customer_key), 0) FROM stored_customers)
            + dense_rank() OVER (PARTITION BY customer_stage = 0
                ORDER BY customer_stage, customer_id, customer_name, segment)) AS customer_key,
        coalesce(product_kept, (SELECT coalesce(max(product_key), 0) FROM stored_products)
            + dense_rank() OVER (PARTITION BY product_stage = 0
                ORDER BY product_stage, product_id, category, sub_category, product_name))
            AS product_key,
        coalesce(place_kept, (SELECT coalesce(max(location_key), 0) FROM stored_locations)
            + dense_rank() OVER (PARTITION BY place_stage = 0
                ORDER BY place_stage, country, state, city, postal_code NULLS FIRST, region))
            AS location_key
    )
    FROM dated
    WHERE stage > 0
),
facts AS (
    WITH lines AS (SELECT * FROM keyed),
    {{enriched}}
    SELECT stage, struct_pack(
        sales_key := row_id, order_number := order_id, ship_mode,
        customer_key, product_key, location_key,
        order_date_key := strftime(order_date, '%Y%m%d')::INTEGER,
        ship_date_key := strftime(ship_date, '%Y%m%d')::INTEGER,
        sales, quantity, discount, profit, profit_margin, shipping_delay_days, is_loss_making
    ) AS fact
    FROM silver
)
SELECT unnest(new.fact),
    CASE WHEN old.stage IS NULL THEN 'inserted'
        WHEN new.fact IS DISTINCT FROM old.fact THEN 'updated'
        ELSE 'unchanged' END AS action
FROM facts AS new
LEFT JOIN facts AS old ON old.stage = 1 AND old.fact.sales_key = new.fact.sales_key
WHERE new.stage = 2
