WITH
{{facts}},
years AS (SELECT "year", sum(sales)::DECIMAL(28, 4) AS total_sales FROM facts GROUP BY ALL),
compared AS (
    SELECT years.*, earlier.total_sales AS prior, years.total_sales - earlier.total_sales AS gain
    FROM years ASOF LEFT JOIN years AS earlier ON years."year" > earlier."year"
)
SELECT "year", total_sales, prior AS prior_year_sales,
    TRY_CAST(CAST((gain * 10000)::HUGEINT * 100000 // nullif(prior * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS yoy_growth_pct
FROM compared
ORDER BY "year"
