WITH
-- Typing keeps only batch_no beside the order columns, so a row's number travels in its place.
numbered AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS batch_no), batch_no AS delivery FROM staged_orders
),
first_typing AS MATERIALIZED (
    WITH staged AS (SELECT * FROM numbered),
    {{typed}}
    SELECT typed.*, delivery FROM typed JOIN numbered USING (batch_no)
),
repaired AS MATERIALIZED (
    SELECT * REPLACE (
        regexp_replace(sales, '[$,]', '', 'g') AS sales,
        regexp_replace(profit, '[$,]', '', 'g') AS profit,
        regexp_replace(postal_code, '^([0-9]+)-[0-9]{4}$', '\1') AS postal_code
    )
    FROM numbered
    WHERE batch_no IN (SELECT batch_no FROM first_typing WHERE bad_columns <> '')
),
second_typing AS MATERIALIZED (
    WITH staged AS (SELECT * FROM repaired),
    {{typed}}
    SELECT t.batch_no AS row_no, r.delivery AS batch_no, t.row_id, t.postal_code, t.sales, t.profit,
        t.bad_columns,
        CASE WHEN t.bad_columns <> '' THEN 'unconvertible'
            WHEN EXISTS (
                FROM first_typing AS later
                WHERE later.bad_columns = '' AND later.row_id = t.row_id
                    AND later.delivery > r.delivery
            ) THEN 'superseded'
            ELSE 'known' END AS outcome
    FROM typed AS t JOIN repaired AS r USING (batch_no)
),
loaded AS MATERIALIZED (
    WITH staged AS (SELECT * FROM staged_orders),
    history AS (SELECT * FROM order_history),
    {{appended}}
    SELECT * EXCLUDE (batch_no) FROM versions
),
replayed AS MATERIALIZED (
    WITH staged AS (
        SELECT * REPLACE (delivery AS batch_no) FROM repaired
        WHERE repaired.batch_no IN (SELECT row_no FROM second_typing WHERE outcome = 'known')
    ),
    history AS (SELECT * FROM loaded),
    {{appended}}
    SELECT batch_no, row_id, postal_code, sales, profit, '' AS bad_columns, bronze_id FROM appended
)
SELECT * EXCLUDE (row_no), NULL::BIGINT AS bronze_id FROM second_typing
EXCEPT ALL
SELECT * EXCLUDE (bronze_id), 'known', NULL FROM replayed
UNION ALL
SELECT * EXCLUDE (bronze_id), 'appended', bronze_id FROM replayed
