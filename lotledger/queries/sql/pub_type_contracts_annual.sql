SELECT period_start AS anio, tipo_de_publicacion, count_contracts
FROM {{publication_type_series}}
WHERE grain = 'year'
