WITH raw AS (SELECT DISTINCT '' AS filename, record_id AS row_number, * FROM portal_records),
months AS (
    SELECT
        date_trunc('month', createddate)::DATE AS period_start,
        list_sort(list(createddate - fecha_del_contrato)) AS delays
    FROM {{cleaned_rows}}
    WHERE titulo_del_contrato IS NOT NULL AND createddate - fecha_del_contrato IS NOT NULL
    GROUP BY ALL
)
SELECT
    period_start,
    len(delays) AS contracts,
    delays[(contracts + 1) // 2] AS median_days,
    delays[(9 * contracts + 9) // 10] AS p90_days,
    delays[-1] AS max_days,
    len(list_filter(delays, lambda days: days > 90)) AS late_contracts
FROM months
