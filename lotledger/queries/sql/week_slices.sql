WITH dated AS (FROM portal_records)
SELECT record_id, createddate, week_slice.* FROM {{sliced_days}}
