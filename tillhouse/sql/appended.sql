{{compared}},
-- The rows that a load appends, and bronze afterwards.
appended AS (
    SELECT (SELECT coalesce(max(bronze_id), 0) FROM history)
            + row_number() OVER (ORDER BY place) AS bronze_id,
        * EXCLUDE (bronze_id, content, place)
    FROM compared
    WHERE place IN (SELECT min(place) FROM compared GROUP BY content HAVING count(bronze_id) = 0)
),
versions AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM appended)
