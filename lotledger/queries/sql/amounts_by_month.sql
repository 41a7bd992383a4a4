SELECT period_start AS mes, importe_total, numero_contratos
FROM {{amounts_by_period}}
WHERE grain = 'month'
