WITH paid AS (
    SELECT nif_del_adjudicatario, sum(importe_total) AS spent
    FROM awarded_lots
    WHERE nif_del_adjudicatario IS NOT NULL
    GROUP BY ALL
    HAVING spent > 0
)
SELECT
    nif_del_adjudicatario,
    row_number() OVER largest_first AS rank_no,
    spent::DOUBLE AS importe_total,
    (sum(spent) OVER largest_first)::DOUBLE AS running_total,
    100 * importe_total / (sum(spent) OVER ())::DOUBLE AS share_pct,
    100 * running_total / (sum(spent) OVER ())::DOUBLE AS running_pct
FROM paid
WINDOW largest_first AS (ORDER BY -spent, nif_del_adjudicatario)
