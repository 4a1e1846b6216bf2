WITH
{{facts}}
SELECT * FROM locations
