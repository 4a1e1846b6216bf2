lines AS (SELECT * FROM order_lines),
{{star}}
