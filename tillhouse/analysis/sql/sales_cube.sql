WITH
lines AS (SELECT *, year(order_date)::INTEGER AS "year" FROM order_lines)
SELECT grouping("year", region, segment, category)::INTEGER AS grouping_level,
    "year", region, segment, category, count(*) AS line_items,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS customer_count,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
FROM lines
GROUP BY CUBE ("year", region, segment, category)
HAVING line_items > 0
