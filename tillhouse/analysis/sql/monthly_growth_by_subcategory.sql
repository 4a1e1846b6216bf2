WITH
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM order_lines
),
series AS (
    SELECT region, sub_category, month_start,
        coalesce(sum(sales), 0)::DECIMAL(28, 4) AS total_sales
    FROM (FROM (SELECT DISTINCT region, sub_category FROM order_lines), months)
    LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM order_lines)
        USING (region, sub_category, month_start)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(total_sales) OVER in_turn AS month_ago, total_sales - month_ago AS month_gain,
        lag(total_sales, 12) OVER in_turn AS year_ago, total_sales - year_ago AS year_gain,
        sum(total_sales) OVER (
            PARTITION BY region, sub_category, year(month_start) ORDER BY month_start) AS in_year,
        sum(total_sales) OVER (in_turn ROWS 11 PRECEDING) AS in_twelve
    FROM series
    WINDOW in_turn AS (PARTITION BY region, sub_category ORDER BY month_start)
)
SELECT region, sub_category, month_start, total_sales,
    TRY_CAST(CAST((month_gain * 10000)::HUGEINT * 100000 // nullif(month_ago * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(18, 2)) AS mom_growth_pct,
    TRY_CAST(CAST((year_gain * 10000)::HUGEINT * 100000 // nullif(year_ago * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(18, 2)) AS yoy_growth_pct,
    in_year::DECIMAL(28, 4) AS ytd_sales, in_twelve::DECIMAL(28, 4) AS trailing_12m_sales
FROM compared
