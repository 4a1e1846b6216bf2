WITH
versions AS (SELECT * FROM order_history),
{{judged}},
lines AS (
    SELECT [trim(customer_id, ' '), trim(customer_name, ' '), trim(segment, ' ')] AS spelling, sales
    FROM judged
    WHERE is_latest
        AND list_has_all(['known_ship_mode', 'known_segment', 'known_category'], broken)
        AND lower(rtrim(ship_mode, ' '))
            IN ('standard class', 'second class', 'first class', 'same day')
        AND lower(rtrim(segment, ' ')) IN ('consumer', 'corporate', 'home office')
        AND lower(rtrim(category, ' ')) IN ('office supplies', 'furniture', 'technology')
),
members AS (
    SELECT min(spelling) AS shown, count(DISTINCT spelling) AS spellings, count(*) AS line_items,
        sum(sales)::DECIMAL(28, 4) AS total_sales
    FROM lines
    GROUP BY list_transform(
        spelling, lambda text: replace(lower(replace(text, 'İ', 'i' || chr(775))), 'ς', 'σ'))
)
SELECT rank() OVER (ORDER BY shown) AS customer_key,
    shown[1] AS customer_id, shown[2] AS customer_name, shown[3] AS segment, * EXCLUDE (shown)
FROM members
