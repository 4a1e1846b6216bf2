WITH
{{facts}}
SELECT
    ['0% (No Discount)', '1-20%', '21-40%', '41-60%', '61%+'][least(ceil(discount * 5), 4)::INT + 1]
        AS discount_band,
    count(*) AS line_items,
    TRY_CAST(CAST((sum(profit_margin) * 10000)::HUGEINT * 100000
        // nullif(count(*) * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS avg_profit_margin_pct,
    sum(profit)::DECIMAL(28, 4) AS total_profit
FROM facts
GROUP BY ALL
ORDER BY avg_profit_margin_pct DESC, discount_band
