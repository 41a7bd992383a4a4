SELECT DISTINCT
    nif_del_adjudicatario,
    unnest(['name', 'publication_type', 'contract_type']) AS facet,
    unnest([adjudicatario, tipo_de_publicacion, tipo_de_contrato]) AS facet_value
FROM {{dims_per_company}}
WHERE nif_del_adjudicatario IS NOT NULL
