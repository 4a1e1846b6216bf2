WITH
{{merged}},
starting AS (
    SELECT year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month", category,
        count(*) AS line_items,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
    FROM order_lines
    GROUP BY ALL
),
refreshed AS (
    SELECT year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month", category,
        count(*) AS line_items,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
    FROM merged
    GROUP BY ALL
)
SELECT *, true AS changed FROM (FROM refreshed EXCEPT FROM starting)
UNION ALL
SELECT *, false AS changed FROM (FROM refreshed INTERSECT FROM starting)
