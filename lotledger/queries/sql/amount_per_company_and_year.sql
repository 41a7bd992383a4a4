SELECT
    anio_del_contrato, nif_del_adjudicatario,
    sum(importe_total)::DOUBLE AS importe_total,
    count(lote) AS numero_contratos
FROM {{yearly_lots}}
GROUP BY ALL
