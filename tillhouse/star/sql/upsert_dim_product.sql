WITH
latest AS (
    SELECT product_id, category, sub_category, product_name
    FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, row_id DESC) = 1
)
SELECT product_key, latest.*,
    CASE WHEN (old.category, old.sub_category, old.product_name)
        = (latest.category, latest.sub_category, latest.product_name)
        THEN 'unchanged' ELSE 'updated' END AS action
FROM stored_products AS old JOIN latest ON latest.product_id = old.product_id
UNION ALL
SELECT *, 'unchanged' FROM stored_products ANTI JOIN latest USING (product_id)
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM stored_products)
    + rank() OVER (ORDER BY product_id), *, 'inserted'
FROM latest ANTI JOIN stored_products USING (product_id)
