WITH
{{facts}}
SELECT "year", ship_mode, sum(sales)::DECIMAL(28, 4) AS total_sales, count(*) AS line_items
FROM facts
GROUP BY ALL
ORDER BY "year", total_sales DESC, ship_mode
