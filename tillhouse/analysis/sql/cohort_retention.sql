WITH
lines AS (
    SELECT *,
        date_trunc('quarter', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM order_lines
),
cohorts AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
),
activity AS (
    SELECT cohort_start, (date_diff('month', cohort_start, order_date) // 3)::INTEGER
            AS quarters_since,
        cohort_size, count(DISTINCT customer_id) AS active,
        sum(sales)::DECIMAL(28, 4) AS total_sales
    FROM lines JOIN cohorts USING (cohort_start)
    GROUP BY ALL
)
SELECT cohort_start, quarters_since, cohort_size, active AS active_customers,
    TRY_CAST(CAST((active * 10000)::HUGEINT * 100000 // nullif(cohort_size * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS retention_pct,
    total_sales
FROM activity
