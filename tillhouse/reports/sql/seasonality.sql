WITH
{{facts}},
months AS (
    SELECT "year", "month", monthname(order_date) AS month_name, sum(sales) AS sales
    FROM facts
    GROUP BY ALL
)
SELECT "month", month_name,
    TRY_CAST(CAST((sum(sales) * 10000)::HUGEINT * 10000000 // nullif(count(*) * 10000, 0)::HUGEINT
        AS DECIMAL(30, 0)) * 0.0000001 AS DECIMAL(38, 6)) AS avg_monthly_sales_across_years
FROM months
GROUP BY ALL
ORDER BY "month"
