WITH dated AS (
    SELECT *, 50000 AS row_cap
    FROM portal_records
    WHERE createddate BETWEEN DATE '2021-01-01' AND DATE '2025-11-30'
)
SELECT
    planned.slice_name,
    row_number() OVER (PARTITION BY planned ORDER BY record_id) AS row_number,
    nullif(COLUMNS(* EXCLUDE (record_id, createddate, row_cap, planned)), '')
FROM {{planned_records}}
