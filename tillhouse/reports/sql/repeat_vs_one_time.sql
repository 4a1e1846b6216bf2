WITH
{{facts}},
buyers AS (
    SELECT sum(sales) AS sales,
        CASE count(DISTINCT order_id) WHEN 1 THEN 'One-Time Customer' ELSE 'Repeat Customer' END
            AS customer_type
    FROM facts
    GROUP BY customer_id
)
SELECT customer_type, count(*) AS customer_count, sum(sales)::DECIMAL(28, 4) AS total_sales
FROM buyers
GROUP BY ALL
