WITH
{{facts}},
own_keys AS (
    SELECT row_id AS sales_key, customer_key, product_key, location_key
    FROM facts
    JOIN lines USING (row_id, customer_name, segment, category, sub_category, product_name, region)
)
SELECT * FROM fact_rows
SEMI JOIN own_keys USING (sales_key, customer_key, product_key, location_key)
