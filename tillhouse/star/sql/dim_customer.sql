WITH
{{facts}}
SELECT * FROM customers
