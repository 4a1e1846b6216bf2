WITH
staged AS (SELECT * FROM staged_orders),
history AS (SELECT * FROM order_history),
{{compared}},
sent AS (
    SELECT * FROM compared
    WHERE place IN (
        SELECT min(place) FROM compared WHERE bronze_id IS NULL GROUP BY batch_no, content
    )
    QUALIFY place = max(place) OVER (PARTITION BY batch_no, row_id)
),
states AS (
    SELECT *,
        content IS DISTINCT FROM lag(content) OVER (
            PARTITION BY row_id ORDER BY batch_no NULLS FIRST, bronze_id) AS is_change,
        row_number() OVER (PARTITION BY content ORDER BY batch_no NULLS FIRST) > 1 AS is_revert
    FROM (SELECT * FROM sent UNION ALL SELECT * FROM compared WHERE bronze_id IS NOT NULL)
)
SELECT (SELECT coalesce(max(bronze_id), 0) FROM history)
        + row_number() OVER (ORDER BY batch_no, row_id) AS bronze_id,
    * EXCLUDE (bronze_id, content, place, is_change)
FROM states
WHERE batch_no IS NOT NULL AND is_change
