WITH
ranked AS (
    SELECT product_id, sum(sales)::DECIMAL(28, 4) AS total_sales,
        row_number() OVER by_sales AS sales_rank, sum(sum(sales)) OVER by_sales AS so_far,
        sum(sum(sales)) OVER () AS whole
    FROM order_lines
    GROUP BY product_id
    WINDOW by_sales AS (ORDER BY sum(sales) DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, so_far::DECIMAL(28, 4) AS cumulative_sales,
    TRY_CAST(CAST((so_far * 10000)::HUGEINT * 100000 // nullif(whole * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS cumulative_pct,
    CASE WHEN so_far - total_sales < whole * 0.80 THEN 'A'
        WHEN so_far - total_sales < whole * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
