SELECT period_start AS anio, importe_total, numero_contratos
FROM {{amounts_by_period}}
WHERE grain = 'year'
