SELECT period_start AS anio, tipo_de_publicacion, total_importe
FROM {{publication_type_series}}
WHERE grain = 'year'
