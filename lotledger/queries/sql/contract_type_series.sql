SELECT
    grain, period_start, tipo_de_contrato,
    count(lote) AS count_contracts,
    sum(importe_total)::DOUBLE AS total_importe
FROM {{lots_in_periods}}
GROUP BY ALL
