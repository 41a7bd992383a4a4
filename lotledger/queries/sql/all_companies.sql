SELECT
    nif_del_adjudicatario,
    first(adjudicatario ORDER BY named_lots DESC, adjudicatario) AS adjudicatario,
    sum(importe_total)::DOUBLE AS importe_total,
    count(DISTINCT [adjudicatario]) AS numero_contratos
FROM (
    SELECT
        *,
        count(adjudicatario) OVER (PARTITION BY nif_del_adjudicatario, adjudicatario) AS named_lots
    FROM awarded_lots
)
GROUP BY ALL
