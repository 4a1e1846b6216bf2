-- From `staged`: the rows in the bronze types, with the columns that could not be converted.
converted AS (
    SELECT s.batch_no,
        CASE WHEN regexp_full_match(s.row_id, form.whole)
            THEN TRY_CAST(trim(s.row_id, ' ') AS BIGINT) END AS row_id,
        CASE WHEN length(s.order_id) <= 20 THEN s.order_id END AS order_id,
        CASE WHEN regexp_full_match(s.order_date, form.day)
            AND NOT regexp_matches(s.order_date, '0000')
            THEN try_strptime(trim(s.order_date, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
            END AS order_date,
        CASE WHEN regexp_full_match(s.ship_date, form.day)
            AND NOT regexp_matches(s.ship_date, '0000')
            THEN try_strptime(trim(s.ship_date, ' '), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
            END AS ship_date,
        CASE WHEN length(s.ship_mode) <= 50 THEN s.ship_mode END AS ship_mode,
        CASE WHEN length(s.customer_id) <= 20 THEN s.customer_id END AS customer_id,
        CASE WHEN length(s.customer_name) <= 200 THEN s.customer_name END AS customer_name,
        CASE WHEN length(s.segment) <= 50 THEN s.segment END AS segment,
        CASE WHEN length(s.country) <= 100 THEN s.country END AS country,
        CASE WHEN length(s.city) <= 100 THEN s.city END AS city,
        CASE WHEN length(s.state) <= 100 THEN s.state END AS state,
        CASE WHEN regexp_full_match(s.postal_code, form.whole)
            THEN TRY_CAST(trim(s.postal_code, ' ') AS INTEGER) END AS postal_code,
        CASE WHEN length(s.region) <= 50 THEN s.region END AS region,
        CASE WHEN length(s.product_id) <= 30 THEN s.product_id END AS product_id,
        CASE WHEN length(s.category) <= 50 THEN s.category END AS category,
        CASE WHEN length(s.sub_category) <= 50 THEN s.sub_category END AS sub_category,
        CASE WHEN length(s.product_name) <= 500 THEN s.product_name END AS product_name,
        CASE WHEN regexp_full_match(s.sales, form.amount)
            THEN TRY_CAST(trim(s.sales, ' ') AS DECIMAL(18, 4)) END AS sales,
        CASE WHEN regexp_full_match(s.quantity, form.whole)
            THEN TRY_CAST(trim(s.quantity, ' ') AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(s.discount, form.amount)
            THEN TRY_CAST(trim(s.discount, ' ') AS DECIMAL(5, 2)) END AS discount,
        CASE WHEN regexp_full_match(s.profit, form.amount)
            THEN TRY_CAST(trim(s.profit, ' ') AS DECIMAL(18, 4)) END AS profit,
        s AS raw
    FROM staged AS s, (
        SELECT ' *[+-]?[0-9]+ *' AS whole,
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *' AS amount,
            ' *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) *' AS "day"
    ) AS form
),
typed AS (
    SELECT * EXCLUDE (raw), concat_ws(',',
        CASE WHEN row_id IS NULL THEN 'row_id' END,
        CASE WHEN order_id IS NULL AND raw.order_id IS NOT NULL THEN 'order_id' END,
        CASE WHEN order_date IS NULL AND trim(raw.order_date, ' ') <> '' THEN 'order_date' END,
        CASE WHEN ship_date IS NULL AND trim(raw.ship_date, ' ') <> '' THEN 'ship_date' END,
        CASE WHEN ship_mode IS NULL AND raw.ship_mode IS NOT NULL THEN 'ship_mode' END,
        CASE WHEN customer_id IS NULL AND raw.customer_id IS NOT NULL THEN 'customer_id' END,
        CASE WHEN customer_name IS NULL AND raw.customer_name IS NOT NULL THEN 'customer_name' END,
        CASE WHEN segment IS NULL AND raw.segment IS NOT NULL THEN 'segment' END,
        CASE WHEN country IS NULL AND raw.country IS NOT NULL THEN 'country' END,
        CASE WHEN city IS NULL AND raw.city IS NOT NULL THEN 'city' END,
        CASE WHEN state IS NULL AND raw.state IS NOT NULL THEN 'state' END,
        CASE WHEN postal_code IS NULL AND trim(raw.postal_code, ' ') <> '' THEN 'postal_code' END,
        CASE WHEN region IS NULL AND raw.region IS NOT NULL THEN 'region' END,
        CASE WHEN product_id IS NULL AND raw.product_id IS NOT NULL THEN 'product_id' END,
        CASE WHEN category IS NULL AND raw.category IS NOT NULL THEN 'category' END,
        CASE WHEN sub_category IS NULL AND raw.sub_category IS NOT NULL THEN 'sub_category' END,
        CASE WHEN product_name IS NULL AND raw.product_name IS NOT NULL THEN 'product_name' END,
        CASE WHEN sales IS NULL AND trim(raw.sales, ' ') <> '' THEN 'sales' END,
        CASE WHEN quantity IS NULL AND trim(raw.quantity, ' ') <> '' THEN 'quantity' END,
        CASE WHEN discount IS NULL AND trim(raw.discount, ' ') <> '' THEN 'discount' END,
        CASE WHEN profit IS NULL AND trim(raw.profit, ' ') <> '' THEN 'profit' END
    ) AS bad_columns
    FROM converted
)
