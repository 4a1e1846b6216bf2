WITH
{{facts}}
SELECT "year", category,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
FROM facts
GROUP BY ALL
ORDER BY "year", total_sales DESC, category
