WITH
{{merged}}
SELECT merged.*,
    CASE WHEN old.row_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM old THEN 'updated'
        ELSE 'unchanged' END AS action
FROM merged LEFT JOIN order_lines AS old ON old.row_id = merged.row_id
