WITH
arrivals AS (
    SELECT bronze_load_date::DATE AS load_day, bronze_load_date::DATE - order_date AS waited, sales
    FROM order_history
    QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY row_id)
)
SELECT load_day, count(*) AS new_lines, count(*) - count(waited) AS undated_lines,
    count(*) FILTER (waited > 14) AS late_lines,
    coalesce(sum(sales) FILTER (waited > 14), 0)::DECIMAL(28, 4) AS late_sales,
    max(waited)::INTEGER AS max_lag_days
FROM arrivals
GROUP BY load_day
