WITH best AS (
    SELECT
        adjudicatario,
        nif_del_adjudicatario AS proposed_id,
        count(*) AS lots,
        count(*) OVER (PARTITION BY adjudicatario) AS ids
    FROM awarded_lots
    WHERE nif_del_adjudicatario <> '' AND adjudicatario <> ''
    GROUP BY adjudicatario, proposed_id
    QUALIFY row_number() OVER (PARTITION BY adjudicatario ORDER BY -lots, proposed_id) = 1
)
SELECT
    no_expediente, referencia, titulo_del_contrato, lote, adjudicatario,
    coalesce(ids, 0) AS candidates,
    proposed_id,
    coalesce(lots, 0) AS supporting_lots
FROM awarded_lots LEFT JOIN best USING (adjudicatario)
WHERE coalesce(nif_del_adjudicatario, '') = ''
