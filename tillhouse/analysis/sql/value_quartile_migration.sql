WITH
lines AS (SELECT *, year(order_date)::INTEGER AS "year" FROM order_lines),
tiered AS (
    SELECT "year", customer_id, sum(sales) AS sales,
        ntile(4) OVER (PARTITION BY "year" ORDER BY sum(sales) DESC, customer_id) AS tier
    FROM lines
    GROUP BY "year", customer_id
),
earlier AS (SELECT * REPLACE ("year" + 1 AS "year") FROM tiered)
SELECT "year", coalesce(earlier.tier, 0)::INTEGER AS from_quartile,
    coalesce(tiered.tier, 0)::INTEGER AS to_quartile, count(*) AS customer_count,
    sum(coalesce(earlier.sales, 0))::DECIMAL(28, 4) AS prior_year_sales,
    sum(coalesce(tiered.sales, 0))::DECIMAL(28, 4) AS total_sales
FROM tiered FULL JOIN earlier USING ("year", customer_id)
WHERE "year" > (SELECT min("year") FROM lines) AND "year" <= (SELECT max("year") FROM lines)
GROUP BY ALL
