SELECT
    adjudicador,
    count(*) AS lots,
    count(*) FILTER (importe_de_adjudicacion >= 14500) AS lots_just_under,
    100 * lots_just_under / lots AS just_under_pct,
    (7 * lots_just_under - lots) / sqrt(6 * lots) AS excess_z
FROM awarded_lots
WHERE tipo_de_publicacion = 'Contratos menores'
    AND importe_de_adjudicacion BETWEEN 11500 AND 14999.99
GROUP BY adjudicador
