{{typed}},
-- From `history` and the convertible rows: all of them, with the text by which rows are compared.
compared AS (
    SELECT *,
        to_json(row(
            row_id, rtrim(order_id, ' '), order_date, ship_date, rtrim(ship_mode, ' '),
            rtrim(customer_id, ' '), rtrim(customer_name, ' '), rtrim(segment, ' '),
            rtrim(country, ' '), rtrim(city, ' '), rtrim(state, ' '), postal_code,
            rtrim(region, ' '), rtrim(product_id, ' '), rtrim(category, ' '),
            rtrim(sub_category, ' '), rtrim(product_name, ' '), sales::VARCHAR, quantity,
            discount, profit::VARCHAR
        ))::VARCHAR AS content,
        row_number() OVER (ORDER BY batch_no,
            row_id NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST,
            ship_date NULLS FIRST, ship_mode NULLS FIRST, customer_id NULLS FIRST,
            customer_name NULLS FIRST, segment NULLS FIRST, country NULLS FIRST,
            city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST,
            product_id NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
            product_name NULLS FIRST, sales NULLS FIRST, quantity NULLS FIRST,
            discount NULLS FIRST, profit NULLS FIRST
        ) AS place
    FROM (
        SELECT * EXCLUDE (bad_columns) FROM typed WHERE bad_columns = ''
        UNION ALL BY NAME
        SELECT * EXCLUDE (bronze_load_date) FROM history
    )
)
