WITH
products AS (
    SELECT year(order_date)::INTEGER AS "year", country, state, product_id,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
    FROM order_lines
    GROUP BY ALL
)
SELECT "year", country, state, 'profit' AS ranking,
    (row_number() OVER (
        PARTITION BY "year", country, state ORDER BY total_profit DESC, product_id
    ))::INTEGER AS rank_no,
    product_id, total_sales, total_profit
FROM products
QUALIFY rank_no <= 10
UNION ALL
SELECT "year", country, state, 'loss' AS ranking,
    (row_number() OVER (
        PARTITION BY "year", country, state ORDER BY total_profit, product_id
    ))::INTEGER AS rank_no,
    product_id, total_sales, total_profit
FROM products
WHERE total_profit < 0
QUALIFY rank_no <= 10
