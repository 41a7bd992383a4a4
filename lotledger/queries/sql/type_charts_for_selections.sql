SELECT
    selection_id, breakdown, grain, period_start, name,
    count(lote) AS count_contracts,
    sum(importe_total)::DOUBLE AS total_importe
FROM page_selections
JOIN (
    SELECT
        *,
        unnest(['publication_type', 'contract_type']) AS breakdown,
        unnest([tipo_de_publicacion, tipo_de_contrato]) AS name
    FROM {{lots_in_periods}}
)
    ON (contract_years IS NULL OR list_contains(contract_years, year(fecha_del_contrato)))
    AND (contract_types IS NULL OR list_contains(contract_types, tipo_de_contrato))
    AND (publication_types IS NULL OR list_contains(publication_types, tipo_de_publicacion))
GROUP BY ALL
