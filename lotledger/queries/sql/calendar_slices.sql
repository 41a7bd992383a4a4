WITH dated AS (
    SELECT moment::DATE AS createddate, record_id
    FROM generate_series(DATE '2021-01-01', DATE '2025-11-30', INTERVAL 1 DAY) AS calendar (moment)
    LEFT JOIN portal_records ON createddate = moment::DATE
),
listed AS (
    SELECT unnest([month_slice, week_slice, day_slice], recursive := true), record_id
    FROM {{sliced_days}}
)
SELECT slice_name, grain, first_date, last_date, count(record_id) AS record_count
FROM listed
GROUP BY ALL
