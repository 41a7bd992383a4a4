-- The lots before the day that stands for now, dated as the charts show them.
SELECT * REPLACE (fecha_del_contrato + 1 AS fecha_del_contrato)
FROM awarded_lots
WHERE year(awarded_lots.fecha_del_contrato) < 2026
