WITH
{{facts}},
copied AS (SELECT row_id, count(*) AS copies, sum(sales) AS inflated FROM facts GROUP BY row_id),
years AS (
    SELECT year(order_date)::INTEGER AS "year", count(*) AS silver_lines,
        sum(copies)::BIGINT AS fact_rows, count(*) FILTER (copies > 1) AS multiplied_lines,
        sum(sales)::DECIMAL(28, 4) AS silver_sales, sum(inflated)::DECIMAL(28, 4) AS fact_sales,
        sum(inflated - sales) AS excess,
        count(*) FILTER (ship_date NOT IN (SELECT order_date FROM lines)) AS orphans
    FROM lines JOIN copied USING (row_id)
    GROUP BY 1
)
SELECT * EXCLUDE (excess, orphans),
    TRY_CAST(CAST((excess * 10000)::HUGEINT * 100000 // nullif(silver_sales * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(18, 2)) AS inflation_pct,
    orphans AS orphan_ship_lines
FROM years
