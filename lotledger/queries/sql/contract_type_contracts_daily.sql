SELECT period_start AS dia, tipo_de_contrato, count_contracts
FROM {{contract_type_series}}
WHERE grain = 'day'
