SELECT
    selection_id, grain, period_start,
    sum(importe_total)::DOUBLE AS importe_total,
    count(lote) AS numero_contratos
FROM page_selections
JOIN {{lots_in_periods}}
    ON (contract_years IS NULL OR list_contains(contract_years, year(fecha_del_contrato)))
    AND (contract_types IS NULL OR list_contains(contract_types, tipo_de_contrato))
    AND (publication_types IS NULL OR list_contains(publication_types, tipo_de_publicacion))
GROUP BY ALL
