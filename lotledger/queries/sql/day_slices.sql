WITH dated AS (FROM portal_records)
SELECT record_id, createddate, day_slice.* FROM {{sliced_days}}
