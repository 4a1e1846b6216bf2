WITH
{{facts}}
SELECT * FROM products
