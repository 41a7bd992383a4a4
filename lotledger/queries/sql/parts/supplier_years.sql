-- Spending per authority, year and tax id, where both parties are known.
SELECT
    adjudicador, anio_del_contrato, nif_del_adjudicatario,
    count(*) AS lots,
    sum(importe_total) AS spent
FROM {{yearly_lots}}
WHERE adjudicador IS NOT NULL AND nif_del_adjudicatario IS NOT NULL
GROUP BY ALL
