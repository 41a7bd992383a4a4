SELECT period_start AS trimestre, tipo_de_contrato, count_contracts
FROM {{contract_type_series}}
WHERE grain = 'quarter'
