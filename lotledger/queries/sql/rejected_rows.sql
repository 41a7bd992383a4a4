WITH raw AS (FROM raw_contracts)
SELECT
    filename,
    row_number,
    CASE
        WHEN fecha_del_contrato IS NULL THEN 'no_date'
        WHEN year(fecha_del_contrato) < 2021 THEN 'before_2021'
        WHEN importe_total = 0 THEN 'zero_total'
    END AS reason,
    fecha_del_contrato,
    importe_total::DOUBLE AS importe_total
FROM {{completed_rows}}
WHERE reason IS NOT NULL
