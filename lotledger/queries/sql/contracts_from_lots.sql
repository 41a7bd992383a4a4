SELECT
    no_expediente, referencia, titulo_del_contrato,
    count(*) AS lots,
    count(DISTINCT nif_del_adjudicatario) AS companies,
    min(fecha_del_contrato) AS first_date,
    max(fecha_del_contrato) AS last_date,
    arg_min(adjudicador, lote) AS adjudicador,
    arg_min(presupuesto_de_licitacion, lote)::DOUBLE AS presupuesto_de_licitacion,
    sum(importe_de_adjudicacion)::DOUBLE AS importe_de_adjudicacion,
    sum(importe_total)::DOUBLE AS importe_total
FROM {{identified_lots}}
GROUP BY ALL
