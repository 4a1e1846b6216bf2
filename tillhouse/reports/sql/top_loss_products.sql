WITH
{{facts}}
SELECT product_id, product_name, category,
    sum(profit)::DECIMAL(28, 4) AS total_profit, sum(sales)::DECIMAL(28, 4) AS total_sales,
    count(*) AS orders_count
FROM facts
GROUP BY ALL
HAVING total_profit < 0
ORDER BY total_profit, product_id, product_name, category
LIMIT 10
