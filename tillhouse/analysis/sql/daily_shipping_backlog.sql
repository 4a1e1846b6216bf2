WITH
days AS (
    SELECT unnest(generate_series(
        min(least(order_date, ship_date)), max(greatest(order_date, ship_date)), INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM order_lines
),
stays AS (
    SELECT *, unnest(generate_series(order_date, ship_date, INTERVAL 1 DAY))::DATE AS full_date
    FROM order_lines
)
SELECT ship_mode, full_date,
    count(*) FILTER (order_date = full_date) AS ordered_lines,
    count(*) FILTER (ship_date = full_date) AS shipped_lines,
    count(*) FILTER (ship_date > full_date) AS open_lines,
    coalesce(sum(sales) FILTER (ship_date > full_date), 0)::DECIMAL(28, 4) AS open_sales
FROM (FROM (SELECT DISTINCT ship_mode FROM order_lines), days)
LEFT JOIN stays USING (ship_mode, full_date)
GROUP BY ALL
