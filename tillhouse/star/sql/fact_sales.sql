WITH
{{facts}}
SELECT * FROM fact_rows
