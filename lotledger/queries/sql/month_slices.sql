WITH dated AS (FROM portal_records)
SELECT record_id, createddate, month_slice.* FROM {{sliced_days}}
