SELECT DISTINCT
    adjudicador, nif_del_adjudicatario, fecha_del_contrato,
    count(*) OVER recent AS window_lots,
    (sum(importe_de_adjudicacion) OVER recent)::DOUBLE AS window_total,
    min(fecha_del_contrato) OVER recent AS first_date
FROM awarded_lots
WHERE tipo_de_publicacion = 'Contratos menores'
    AND adjudicador IS NOT NULL AND nif_del_adjudicatario IS NOT NULL
    AND importe_de_adjudicacion > 0 AND importe_de_adjudicacion < 15000
WINDOW recent AS (
    PARTITION BY adjudicador, nif_del_adjudicatario
    ORDER BY fecha_del_contrato RANGE INTERVAL 29 DAYS PRECEDING
)
QUALIFY window_total >= 15000
