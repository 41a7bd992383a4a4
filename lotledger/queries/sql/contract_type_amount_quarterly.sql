SELECT period_start AS trimestre, tipo_de_contrato, total_importe
FROM {{contract_type_series}}
WHERE grain = 'quarter'
