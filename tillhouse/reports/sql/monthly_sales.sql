WITH
{{facts}}
SELECT "year", "month", monthname(order_date) AS month_name,
    sum(sales)::DECIMAL(28, 4) AS total_sales
FROM facts
GROUP BY ALL
ORDER BY ALL
