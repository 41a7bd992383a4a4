SELECT period_start AS mes, tipo_de_publicacion, count_contracts
FROM {{publication_type_series}}
WHERE grain = 'month'
