WITH days AS {{covered_days}},
spans AS (
    SELECT
        folder,
        generate_series(date_trunc('month', min(covered)), last_day(max(covered)), INTERVAL 1 DAY)
            AS span
    FROM days
    GROUP BY folder
),
missing AS (
    SELECT folder, unnest(span)::DATE AS lost FROM spans EXCEPT SELECT folder, covered FROM days
)
SELECT folder, min(lost) AS first_date, max(lost) AS last_date, count(*) AS missing_days
FROM (SELECT *, lost - (count(*) OVER (PARTITION BY folder ORDER BY lost))::INT AS run FROM missing)
GROUP BY folder, run
