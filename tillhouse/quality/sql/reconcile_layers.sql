WITH
versions AS (SELECT * FROM order_history),
{{judged}}
SELECT date_trunc('month', order_date)::DATE AS order_month,
    CASE WHEN NOT is_latest THEN 'superseded' WHEN is_valid THEN 'in_silver' ELSE 'rejected' END
        AS outcome,
    count(*) AS versions,
    sum(coalesce(sales, 0))::DECIMAL(28, 4) AS total_sales,
    sum(coalesce(profit, 0))::DECIMAL(28, 4) AS total_profit
FROM judged
GROUP BY ALL
