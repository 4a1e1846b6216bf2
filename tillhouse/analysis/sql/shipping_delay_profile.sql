WITH
modes AS (
    SELECT region, ship_mode, count(*) AS line_items, sum(ship_date - order_date) AS waited,
        list_sort(list((ship_date - order_date)::INTEGER)) AS delays
    FROM order_lines
    GROUP BY ALL
)
SELECT region, ship_mode, line_items,
    TRY_CAST(CAST((waited * 10000)::HUGEINT * 1000 // nullif(line_items * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS avg_delay_days,
    delays[(line_items * 50 + 99) // 100] AS p50_days,
    delays[(line_items * 90 + 99) // 100] AS p90_days,
    delays[(line_items * 99 + 99) // 100] AS p99_days,
    delays[-1] AS max_days
FROM modes
