SELECT period_start AS mes, tipo_de_contrato, count_contracts
FROM {{contract_type_series}}
WHERE grain = 'month'
