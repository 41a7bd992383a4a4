SELECT period_start AS trimestre, importe_total, numero_contratos
FROM {{amounts_by_period}}
WHERE grain = 'quarter'
