WITH
fits AS (
    SELECT category, sub_category, count(*) AS line_items, avg(x) AS mean_x, avg(y) AS mean_y,
        abs(covar_pop(x, y)) > 1e-14 * sqrt(avg(x * x) * avg(y * y)) AS sloped,
        CASE WHEN min(x) < max(x) THEN if(sloped, covar_pop(x, y) / var_pop(x), 0) END AS slope,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN if(sloped, corr(x, y) ** 2, 0) END
            AS r_squared
    FROM (
        SELECT *, discount::DOUBLE AS x,
            (profit::DECIMAL(28, 4) * 10000)::HUGEINT
                / (sales::DECIMAL(28, 4) * 10000)::HUGEINT AS y
        FROM order_lines
    )
    GROUP BY category, sub_category
)
SELECT category, sub_category, line_items, mean_y - slope * mean_x AS intercept, slope, r_squared,
    CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM fits
