SELECT period_start AS dia, tipo_de_publicacion, count_contracts
FROM {{publication_type_series}}
WHERE grain = 'day'
