WITH
{{facts}},
product_totals AS (
    SELECT product_id, product_name, category, sum(sales) AS sales, sum(profit) AS profit
    FROM facts
    GROUP BY ALL
),
results AS (
    SELECT 'top_loss_products' AS report, list(sales) AS sales FROM (
        FROM product_totals WHERE profit < 0
        ORDER BY profit, product_id, product_name, category LIMIT 10)
    UNION ALL SELECT 'top_profit_products', list(sales) FROM (
        FROM product_totals ORDER BY profit DESC, product_id, product_name, category LIMIT 10)
    UNION ALL SELECT 'top_customers_by_sales', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY customer_key ORDER BY 1 DESC LIMIT 10)
    UNION ALL SELECT 'top_customers_by_profit', list(NULL) FROM (
        SELECT DISTINCT customer_name, segment FROM facts LIMIT 10)
    UNION ALL SELECT 'margin_by_discount_band', list(NULL) FROM (
        SELECT DISTINCT least(ceil(discount * 5), 4) FROM facts)
    UNION ALL SELECT 'loss_share', [NULL]
    UNION ALL SELECT 'seasonality', list(NULL) FROM (SELECT DISTINCT "month" FROM facts)
    UNION ALL SELECT 'repeat_vs_one_time', list(sales) FROM (
        SELECT sum(sales) AS sales
        FROM (
            SELECT count(DISTINCT order_id) AS orders, sum(sales) AS sales
            FROM facts GROUP BY customer_id)
        GROUP BY orders = 1)
    UNION ALL SELECT 'margin_by_subcategory', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY category, sub_category)
    UNION ALL SELECT 'sales_by_category', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY category)
    UNION ALL SELECT 'profit_by_ship_mode', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY ship_mode)
    UNION ALL SELECT 'segment_contribution', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY segment)
    UNION ALL SELECT 'order_value_by_segment', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY segment)
    UNION ALL SELECT 'customer_value_quartiles', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY customer_key)
    UNION ALL SELECT 'monthly_trend', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY "year", "month")
    UNION ALL SELECT 'monthly_sales', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY "year", "month")
    UNION ALL SELECT 'yoy_growth', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY "year")
    UNION ALL SELECT 'ship_mode_by_year', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY "year", ship_mode)
    UNION ALL SELECT 'category_by_year', list(sales) FROM (
        SELECT sum(sales) AS sales FROM facts GROUP BY "year", category)
)
SELECT report, coalesce(len(sales), 0) AS row_count, list_sum(sales)::DECIMAL(38, 4) AS sales_sum
FROM results
