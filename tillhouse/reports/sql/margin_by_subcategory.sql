WITH
{{facts}}
SELECT category, sub_category,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
    TRY_CAST(CAST((sum(profit) * 10000)::HUGEINT * 100000 // nullif(sum(sales) * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS profit_margin_pct
FROM facts
GROUP BY ALL
ORDER BY profit_margin_pct DESC, category, sub_category
