SELECT
    grain, period_start,
    sum(importe_total)::DOUBLE AS importe_total,
    count(lote) AS numero_contratos
FROM {{lots_in_periods}}
GROUP BY ALL
