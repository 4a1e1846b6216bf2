-- From `days`: the attributes of each `full_date`.
calendar AS (
    SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
        year(full_date)::INTEGER AS "year", quarter(full_date)::INTEGER AS "quarter",
        month(full_date)::INTEGER AS "month", monthname(full_date) AS month_name,
        day(full_date)::INTEGER AS "day", dayname(full_date) AS day_name,
        (isodow(full_date) >= 6)::INTEGER AS is_weekend
    FROM days
)
