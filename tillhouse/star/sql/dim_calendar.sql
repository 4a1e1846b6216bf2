WITH
days AS (
    SELECT unnest(generate_series(
        min(least(order_date, ship_date)), max(greatest(order_date, ship_date)), INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM order_lines
),
{{calendar}}
SELECT * FROM calendar
