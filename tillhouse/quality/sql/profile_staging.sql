WITH
staged AS (SELECT * FROM staged_orders),
{{typed}},
cells AS (
    FROM staged UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
),
failures AS (
    SELECT batch_no, column_name, count(*) AS failed
    FROM (SELECT batch_no, unnest(string_split(bad_columns, ',')) AS column_name FROM typed)
    GROUP BY ALL
)
SELECT batch_no, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    coalesce(max(failed), 0) AS unconvertible_count
FROM cells LEFT JOIN failures USING (batch_no, column_name)
GROUP BY batch_no, column_name
