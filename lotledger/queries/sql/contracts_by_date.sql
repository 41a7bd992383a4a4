SELECT
    fecha_del_contrato, tipo_de_publicacion, tipo_de_contrato,
    count(lote) AS numero_contratos,
    sum(importe_total)::DOUBLE AS importe_total
FROM {{past_lots}}
GROUP BY ALL
