WITH
{{facts}}
SELECT customer_id, customer_name, segment,
    sum(sales)::DECIMAL(28, 4) AS lifetime_sales, sum(profit)::DECIMAL(28, 4) AS lifetime_profit,
    ntile(4) OVER (ORDER BY sum(sales) DESC, customer_id, customer_name, segment) AS value_quartile
FROM facts
GROUP BY customer_id, customer_name, segment
ORDER BY lifetime_sales DESC, customer_id, customer_name, segment
