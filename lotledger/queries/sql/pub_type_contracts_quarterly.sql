SELECT period_start AS trimestre, tipo_de_publicacion, count_contracts
FROM {{publication_type_series}}
WHERE grain = 'quarter'
