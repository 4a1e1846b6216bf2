WITH
{{facts}}
SELECT ship_mode, count(*) AS line_items,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
    (sum(ship_date - order_date) // count(*))::DECIMAL(9, 2) AS avg_shipping_delay_days
FROM facts
GROUP BY ALL
ORDER BY total_profit DESC, ship_mode
