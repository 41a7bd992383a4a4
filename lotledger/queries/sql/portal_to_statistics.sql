WITH raw AS (SELECT slice_name || '.csv' AS filename, * FROM {{extract_backfill}})
SELECT
    date_trunc('month', fecha_del_contrato + 1)::DATE AS period_start,
    tipo_de_publicacion,
    tipo_de_contrato,
    count(*) AS numero_contratos,
    sum(importe_total)::DOUBLE AS importe_total
FROM {{lots_of_raw_rows}}
WHERE year(fecha_del_contrato) < 2026 AND tipo_de_publicacion IS NOT NULL
GROUP BY ALL
