SELECT
    nif_del_adjudicatario, tipo_de_publicacion, adjudicador, tipo_de_contrato,
    first(adjudicatario ORDER BY adjudicatario IS NULL, -importe_total, adjudicatario)
        AS adjudicatario,
    sum(importe_total)::DOUBLE AS importe_total,
    count(lote) AS numero_contratos
FROM awarded_lots
GROUP BY ALL
