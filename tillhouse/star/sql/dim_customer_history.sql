WITH
days AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM order_lines
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)
),
starts AS (
    SELECT * FROM days
    QUALIFY (customer_name, segment) IS DISTINCT FROM
        lag((customer_name, segment)) OVER (PARTITION BY customer_id ORDER BY order_date)
),
periods AS (
    SELECT customer_id, (row_number() OVER in_turn)::INTEGER AS version_no, customer_name, segment,
        order_date AS valid_from, lead(order_date) OVER in_turn AS valid_to
    FROM starts
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT periods.*, valid_to IS NULL AS is_current, count(*) AS line_items,
    sum(sales)::DECIMAL(28, 4) AS total_sales
FROM periods
JOIN order_lines AS line ON line.customer_id = periods.customer_id
    AND order_date >= valid_from AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
