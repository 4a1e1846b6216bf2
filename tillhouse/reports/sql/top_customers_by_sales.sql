WITH
{{facts}}
SELECT customer_id, customer_name, segment,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
    count(DISTINCT order_id) AS total_orders
FROM facts
GROUP BY ALL
ORDER BY total_sales DESC, customer_id, customer_name, segment
LIMIT 10
