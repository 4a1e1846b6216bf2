WITH
places AS (
    SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END
            AS place_level,
        country, state, city, count(*) AS line_items, count(*) FILTER (profit < 0) AS loss_lines,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
        [country, state][1:2 - bit_count(grouping(state, city))] AS parent
    FROM order_lines
    GROUP BY country, ROLLUP (state, city)
),
shares AS (SELECT *, sum(total_sales) OVER (PARTITION BY parent) AS whole FROM places)
SELECT * EXCLUDE (parent, whole),
    TRY_CAST(CAST((total_sales * 10000)::HUGEINT * 100000 // nullif(whole * 10000, 0)::HUGEINT
        AS DECIMAL(34, 0)) * 0.001 AS DECIMAL(9, 2)) AS pct_of_parent_sales,
    rank() OVER (PARTITION BY parent ORDER BY total_profit DESC) AS profit_rank
FROM shares
