WITH
{{facts}},
totals AS (
    SELECT count(*) AS lines, count(*) FILTER (profit < 0) AS losses,
        sum(least(profit, 0))::DECIMAL(28, 4) AS total_loss
    FROM facts
)
SELECT
    TRY_CAST(CAST((losses * 10000)::HUGEINT * 1000000000000 // nullif(lines * 10000, 0)::HUGEINT
        AS DECIMAL(25, 0)) * 0.000000000001 AS DECIMAL(29, 11)) AS loss_ratio,
    total_loss
FROM totals
