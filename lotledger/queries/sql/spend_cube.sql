SELECT
    grouping(anio_del_contrato, adjudicador_raiz, tipo_de_publicacion, tipo_de_contrato)
        AS rolled_up,
    anio_del_contrato, adjudicador_raiz, tipo_de_publicacion, tipo_de_contrato,
    count(*) AS lots,
    sum(importe_total)::DOUBLE AS importe_total,
    count(DISTINCT nif_del_adjudicatario) AS companies
FROM {{yearly_lots}}
GROUP BY CUBE (anio_del_contrato, adjudicador_raiz, tipo_de_publicacion, tipo_de_contrato)
HAVING lots > 0
