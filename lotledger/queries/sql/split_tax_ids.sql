WITH spellings AS (
    SELECT
        nif_del_adjudicatario,
        upper(nif_del_adjudicatario).regexp_replace('[^A-Z0-9]', '', 'g') AS bare_id,
        count(*) AS lots,
        sum(importe_total) AS spent
    FROM awarded_lots
    GROUP BY ALL
)
SELECT
    nif_del_adjudicatario,
    bare_id,
    first_value(nif_del_adjudicatario) OVER (same_id ORDER BY -lots, nif_del_adjudicatario)
        AS main_id,
    lots,
    spent::DOUBLE AS importe_total,
    (sum(spent) OVER same_id)::DOUBLE AS merged_total
FROM spellings
WHERE bare_id <> ''
WINDOW same_id AS (PARTITION BY bare_id)
QUALIFY count(*) OVER same_id > 1
