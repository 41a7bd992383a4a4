WITH earlier AS (WITH raw AS (FROM raw_contracts) FROM {{lots_of_raw_rows}}),
later AS (WITH raw AS {{period_backfill}} FROM {{lots_of_raw_rows}}),
differing AS (
    SELECT *, true AS was FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, false FROM (FROM later EXCEPT FROM earlier)
)
SELECT
    no_expediente,
    referencia,
    titulo_del_contrato,
    lote,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(was) THEN 'removed' ELSE 'added' END
        AS change_type,
    min(contract_id) FILTER (was) AS old_contract_id,
    min(contract_id) FILTER (NOT was) AS new_contract_id,
    min(importe_total::DOUBLE) FILTER (was) AS old_importe_total,
    min(importe_total::DOUBLE) FILTER (NOT was) AS new_importe_total
FROM differing
GROUP BY ALL
