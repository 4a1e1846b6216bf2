WITH RECURSIVE
uses AS (
    SELECT DISTINCT customer_id, country, state, city, postal_code,
        translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM order_lines
    WHERE customer_name <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM uses AS a JOIN uses AS b USING (name, country, state, city, postal_code)
),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM order_lines
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
),
grouped AS (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL),
totals AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size,
        sum(sales)::DECIMAL(28, 4) AS group_sales
    FROM order_lines JOIN grouped USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, group_id, group_size, group_sales FROM grouped JOIN totals USING (group_id)
