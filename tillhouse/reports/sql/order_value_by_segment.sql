WITH
{{facts}},
segments AS (
    SELECT segment, count(DISTINCT order_id) AS total_orders,
        sum(sales)::DECIMAL(28, 4) AS total_sales
    FROM facts
    GROUP BY segment
)
SELECT *,
    TRY_CAST(CAST((total_sales * 10000)::HUGEINT * 1000 // nullif(total_orders * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(18, 2)) AS avg_order_value
FROM segments
ORDER BY avg_order_value DESC, segment
