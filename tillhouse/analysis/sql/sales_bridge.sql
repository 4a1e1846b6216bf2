WITH
yearly AS (
    SELECT year(order_date)::INTEGER AS "year", category, product_id,
        sum(sales) AS sales, sum(quantity) AS units
    FROM order_lines
    GROUP BY ALL
),
earlier AS (
    SELECT "year" + 1 AS "year", category, product_id, sales AS old_sales, units AS old_units
    FROM yearly
),
products AS (
    SELECT *,
        (((units - old_units) * 1000000000 // (units + old_units))::DECIMAL(18, 0)
            * 0.000000001)::DECIMAL(9, 8) AS unit_shift,
        (unit_shift * (sales + old_sales))::DECIMAL(28, 4) AS volume
    FROM yearly FULL JOIN earlier USING ("year", category, product_id)
)
SELECT "year", category,
    coalesce(sum(old_sales), 0)::DECIMAL(28, 4) AS prior_year_sales,
    coalesce(sum(volume), 0)::DECIMAL(28, 4) AS volume_effect,
    coalesce(sum(sales - old_sales - volume), 0)::DECIMAL(28, 4) AS price_effect,
    coalesce(sum(sales) FILTER (old_sales IS NULL), 0)::DECIMAL(28, 4) AS new_products_effect,
    coalesce(-sum(old_sales) FILTER (sales IS NULL), 0)::DECIMAL(28, 4) AS dropped_products_effect,
    coalesce(sum(sales), 0)::DECIMAL(28, 4) AS total_sales
FROM products
WHERE "year" > (SELECT min("year") FROM yearly) AND "year" <= (SELECT max("year") FROM yearly)
GROUP BY ALL
