WITH
contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM order_lines
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents)
        / (a.orders::DOUBLE * b.orders) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING orders_both >= 2
