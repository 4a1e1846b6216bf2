WITH
versions AS (SELECT * FROM order_history),
{{judged}},
booked AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sales, bronze_load_date AS added,
        lead(bronze_load_date) OVER (PARTITION BY row_id ORDER BY bronze_id) AS taken_back
    FROM judged
    QUALIFY is_valid
),
changes AS (
    SELECT order_month, date_trunc('month', moment)::DATE AS load_month,
        sum(lines)::BIGINT AS line_change, sum(sales)::DECIMAL(28, 4) AS sales_change
    FROM (
        SELECT order_month, added AS moment, 1 AS lines, sales FROM booked
        UNION ALL
        SELECT order_month, taken_back, -1, -sales FROM booked WHERE taken_back IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, (sum(line_change) OVER so_far)::BIGINT AS reported_lines,
    (sum(sales_change) OVER so_far)::DECIMAL(28, 4) AS reported_sales
FROM changes
WINDOW so_far AS (PARTITION BY order_month ORDER BY load_month)
