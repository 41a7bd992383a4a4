SELECT period_start AS dia, tipo_de_publicacion, total_importe
FROM {{publication_type_series}}
WHERE grain = 'day'
