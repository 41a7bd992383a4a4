SELECT period_start AS mes, tipo_de_contrato, total_importe
FROM {{contract_type_series}}
WHERE grain = 'month'
