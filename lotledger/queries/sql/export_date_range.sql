SELECT
    row_number() OVER (ORDER BY record_id) AS row_number,
    count(*) OVER () >= 50000 AS over_cap,
    nullif(COLUMNS(* EXCLUDE (record_id, createddate)), '')
FROM portal_records
WHERE createddate BETWEEN DATE '2023-12-15' AND DATE '2024-04-15'
