SELECT period_start AS dia, importe_total, numero_contratos
FROM {{amounts_by_period}}
WHERE grain = 'day'
