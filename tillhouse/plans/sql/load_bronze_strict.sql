WITH
staged AS (SELECT * FROM staged_orders),
history AS (SELECT * FROM order_history),
{{compared}},
batches AS (
    SELECT batch_no, count(*) AS staged_rows, count(*) FILTER (bad_columns <> '') AS bad_rows
    FROM typed
    GROUP BY batch_no
),
firsts AS (
    SELECT min(batch_no) AS batch_no
    FROM compared
    WHERE bronze_id IS NOT NULL OR batch_no IN (SELECT batch_no FROM batches WHERE bad_rows = 0)
    GROUP BY content
    HAVING count(bronze_id) = 0
)
SELECT batch_no, CASE WHEN bad_rows = 0 THEN 'loaded' ELSE 'failed' END AS status,
    staged_rows, bad_rows,
    (SELECT count(*) FROM firsts WHERE firsts.batch_no = batches.batch_no) AS appended_rows,
    (SELECT count(*) FROM firsts WHERE firsts.batch_no <= batches.batch_no)
        + (SELECT count(*) FROM history) AS bronze_rows
FROM batches
