WITH
{{facts}}
SELECT product_id, product_name, category,
    sum(profit)::DECIMAL(28, 4) AS total_profit, sum(sales)::DECIMAL(28, 4) AS total_sales
FROM facts
GROUP BY ALL
ORDER BY total_profit DESC, product_id, product_name, category
LIMIT 10
