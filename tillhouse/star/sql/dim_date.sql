WITH
days AS (SELECT DISTINCT order_date AS full_date FROM order_lines),
{{calendar}}
SELECT * FROM calendar
