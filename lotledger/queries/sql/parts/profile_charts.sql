-- The three breakdowns of each `page` of the enclosing statement's `shown` lots.
WITH counted AS (
    SELECT
        page,
        breakdown,
        name,
        count(DISTINCT [tipo_de_publicacion, adjudicador, tipo_de_contrato]) AS mart_rows,
        sum(importe_total)::DOUBLE AS importe_total
    FROM (
        SELECT
            *,
            unnest(['authority', 'contract_type', 'publication_type']) AS breakdown,
            unnest([adjudicador, tipo_de_contrato, tipo_de_publicacion]) AS name
        FROM shown
        WHERE page IS NOT NULL AND tipo_de_publicacion IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (importe_total),
    100 * mart_rows / sum(mart_rows) OVER (PARTITION BY page, breakdown) AS share_pct,
    importe_total
FROM counted
