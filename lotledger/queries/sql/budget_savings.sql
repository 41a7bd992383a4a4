WITH first_lots AS (
    SELECT
        *,
        presupuesto_de_licitacion AS budget,
        sum(importe_de_adjudicacion) OVER (PARTITION BY contract) AS award
    FROM {{identified_lots}}
    QUALIFY lote = min(lote) OVER (PARTITION BY contract)
)
SELECT
    anio_del_contrato, procedimiento_de_adjudicacion,
    count(*) AS contracts,
    sum(budget)::DOUBLE AS budget_total,
    sum(award)::DOUBLE AS award_total,
    100 * sum(budget - award)::DOUBLE / sum(budget)::DOUBLE AS saving_pct,
    count(*) FILTER (award > budget) AS over_budget
FROM first_lots
WHERE budget > 0 AND award > 0
GROUP BY ALL
