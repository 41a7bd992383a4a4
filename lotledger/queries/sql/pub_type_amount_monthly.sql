SELECT period_start AS mes, tipo_de_publicacion, total_importe
FROM {{publication_type_series}}
WHERE grain = 'month'
