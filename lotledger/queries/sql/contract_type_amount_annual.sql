SELECT period_start AS anio, tipo_de_contrato, total_importe
FROM {{contract_type_series}}
WHERE grain = 'year'
