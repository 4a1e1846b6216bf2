WITH
{{facts}}
SELECT "year", quarter(order_date)::INTEGER AS "quarter", segment, category, region,
    count(*) AS line_items, sum(quantity)::BIGINT AS total_quantity,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
FROM facts
GROUP BY ALL
