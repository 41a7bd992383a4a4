WITH dated AS (SELECT createddate, unnest([50000, 40])::BIGINT AS row_cap FROM portal_records)
SELECT *, count(*) AS record_count, count(*) >= min(row_cap) AS over_cap
FROM (SELECT row_cap, planned.* FROM {{planned_records}})
GROUP BY ALL
