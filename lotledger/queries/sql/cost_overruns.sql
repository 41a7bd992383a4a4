SELECT
    nif_del_adjudicatario,
    count(*) AS lots,
    count(*) FILTER (importe_total > importe_de_adjudicacion) AS overrun_lots,
    sum(importe_de_adjudicacion)::DOUBLE AS award_total,
    sum(coalesce(importe_de_las_modificaciones, 0))::DOUBLE AS modifications_total,
    sum(coalesce(importe_de_las_prorrogas, 0))::DOUBLE AS extensions_total,
    sum(coalesce(importe_de_la_liquidacion, 0))::DOUBLE AS settlement_total,
    100 * (sum(importe_total) - sum(importe_de_adjudicacion))::DOUBLE / award_total AS overrun_pct
FROM awarded_lots
WHERE nif_del_adjudicatario IS NOT NULL AND importe_de_adjudicacion > 0
GROUP BY nif_del_adjudicatario
