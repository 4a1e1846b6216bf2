WITH
{{facts}},
segments AS (
    SELECT segment, count(DISTINCT customer_id) AS customer_count,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
        (SELECT sum(sales) FROM facts) AS all_sales
    FROM facts
    GROUP BY segment
)
SELECT * EXCLUDE (all_sales),
    TRY_CAST(CAST((total_sales * 10000)::HUGEINT * 100000 // nullif(all_sales * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS pct_of_total_sales
FROM segments
ORDER BY total_sales DESC, segment
