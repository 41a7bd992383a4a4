SELECT period_start AS trimestre, tipo_de_publicacion, total_importe
FROM {{publication_type_series}}
WHERE grain = 'quarter'
