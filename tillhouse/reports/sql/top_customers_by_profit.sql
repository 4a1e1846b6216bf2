WITH
{{facts}}
SELECT customer_name, segment, sum(profit)::DECIMAL(28, 4) AS total_profit
FROM facts
GROUP BY ALL
ORDER BY total_profit DESC, customer_name, segment
LIMIT 10
