SELECT period_start AS anio, tipo_de_contrato, count_contracts
FROM {{contract_type_series}}
WHERE grain = 'year'
