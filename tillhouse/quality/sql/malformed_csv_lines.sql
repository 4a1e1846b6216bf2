WITH
{{csv_records}}
SELECT file_id, line_no, CASE WHEN fields IS NULL THEN 'quoting' ELSE 'width' END AS reason,
    len(fields)::INTEGER AS field_count, line_text
FROM split
WHERE len(fields) IS DISTINCT FROM 21
