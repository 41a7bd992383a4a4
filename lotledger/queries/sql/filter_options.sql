SELECT 'year' AS facet, anio::VARCHAR AS facet_value FROM {{years}}
UNION ALL SELECT 'contract_type', * FROM {{contract_types}}
UNION ALL SELECT 'publication_type', * FROM {{publication_types}}
