WITH RECURSIVE
contents AS (SELECT DISTINCT order_id, sub_category AS item FROM order_lines),
orders AS (SELECT count(DISTINCT order_id) AS all_orders FROM contents),
-- Each frequent set with the orders that contain it, grown by one member at a time.
grown AS (
    SELECT DISTINCT []::VARCHAR[] AS items, order_id FROM contents
    UNION ALL
    SELECT list_append(items, item), order_id
    FROM grown JOIN contents USING (order_id), orders
    WHERE coalesce(item > items[-1], true)
    QUALIFY count(*) OVER (PARTITION BY items, item) * 200 >= greatest(all_orders, 600)
)
SELECT array_to_string(items, '|') AS itemset, len(items)::INTEGER AS item_count,
    count(*) AS order_count,
    TRY_CAST(CAST((count(*) * 10000)::HUGEINT * 100000 // nullif(all_orders * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS support_pct
FROM grown, orders
WHERE len(items) > 0
GROUP BY items, all_orders
