SELECT order_id AS order_number, arg_min(customer_id, row_id) AS customer_id,
    min(order_date) AS order_date, max(ship_date) AS last_ship_date,
    (max(ship_date) - min(order_date))::INTEGER AS days_to_complete,
    count(*) AS line_items, count(DISTINCT product_id) AS products,
    sum(quantity)::BIGINT AS total_quantity,
    sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
    sum(profit) < 0 AS is_loss_making,
    count(DISTINCT (customer_id, order_date)) > 1 AS has_conflict
FROM order_lines
GROUP BY order_id
