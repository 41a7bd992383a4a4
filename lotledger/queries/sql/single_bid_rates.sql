WITH known AS (
    SELECT
        *,
        no_de_ofertas = 1 AS alone,
        100 * avg(alone::INT) OVER (PARTITION BY procedimiento_de_adjudicacion) AS everywhere
    FROM awarded_lots
    WHERE no_de_ofertas > 0
)
SELECT
    adjudicador, procedimiento_de_adjudicacion,
    count(*) AS lots,
    count(*) FILTER (alone) AS single_bid_lots,
    coalesce(sum(importe_total) FILTER (alone), 0)::DOUBLE AS single_bid_total,
    100 * avg(alone::INT) AS single_bid_pct,
    min(everywhere) AS procedure_pct
FROM known
GROUP BY ALL
