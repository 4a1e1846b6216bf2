-- From `lines`: the lines with their derived columns.
silver AS (
    SELECT *,
        TRY_CAST(CAST((profit::DECIMAL(28, 4) * 10000)::HUGEINT * 100000
            // nullif(sales::DECIMAL(28, 4) * 10000, 0)::HUGEINT
            AS DECIMAL(32, 0)) * 0.00001 AS DECIMAL(9, 4)) AS profit_margin,
        year(order_date)::SMALLINT AS order_year,
        month(order_date)::TINYINT AS order_month,
        (ship_date - order_date)::SMALLINT AS shipping_delay_days,
        profit < 0 AS is_loss_making
    FROM lines
)
