WITH dated AS (SELECT DISTINCT record_id, createddate FROM portal_records)
SELECT DISTINCT
    week_slice.slice_name,
    count(*) OVER (PARTITION BY week_slice) AS week_records,
    count(*) OVER (PARTITION BY month_slice) AS month_records,
    CASE
        WHEN month_records < 50000 THEN 'month' WHEN week_records < 50000 THEN 'week' ELSE 'day'
    END AS needed_grain
FROM {{sliced_days}}
