WITH
staged AS (SELECT * FROM staged_orders),
history AS (SELECT * FROM order_history),
{{compared}},
classed AS (
    SELECT batch_no, copies, CASE
        WHEN EXISTS (FROM compared AS past WHERE past.content = sent.content
            AND coalesce(past.batch_no < sent.batch_no, true)) THEN 'known'
        WHEN EXISTS (FROM compared AS past WHERE past.row_id = sent.row_id
            AND coalesce(past.batch_no < sent.batch_no, true)) THEN 'changed'
        ELSE 'new' END AS class
    FROM (
        SELECT batch_no, row_id, content, count(*) AS copies
        FROM compared WHERE bronze_id IS NULL GROUP BY ALL
    ) AS sent
    UNION ALL
    SELECT batch_no, 1, 'unconvertible' FROM typed WHERE bad_columns <> ''
)
SELECT batch_no, sum(copies)::BIGINT AS staged_rows,
    count(*) FILTER (class = 'unconvertible') AS unconvertible_rows,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (class = 'known') AS known_rows,
    count(*) FILTER (class = 'changed') AS changed_rows,
    count(*) FILTER (class = 'new') AS new_rows
FROM classed
GROUP BY batch_no
