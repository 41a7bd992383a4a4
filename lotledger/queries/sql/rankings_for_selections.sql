WITH labelled AS (
    SELECT 'authority' AS ranking, adjudicador[:30] AS label, anio_del_contrato, importe_total
    FROM {{yearly_lots}}
    UNION ALL
    SELECT 'company', directory.adjudicatario[:30], anio_del_contrato, lots.importe_total
    FROM {{yearly_lots}} AS lots
    LEFT JOIN {{all_companies}} AS directory USING (nif_del_adjudicatario)
),
chosen AS (
    SELECT selection_id, coalesce(contract_years, (SELECT list(anio) FROM {{years}})) AS ticked
    FROM page_selections
)
SELECT
    selection_id,
    ranking,
    row_number() OVER (PARTITION BY selection_id, ranking ORDER BY -sum(importe_total), label)
        AS rank_no,
    label,
    sum(importe_total)::DOUBLE AS importe_total
FROM chosen JOIN labelled ON list_contains(ticked, anio_del_contrato)
GROUP BY selection_id, ranking, label
QUALIFY rank_no <= 50
