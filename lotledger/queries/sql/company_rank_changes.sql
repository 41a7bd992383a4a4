WITH ranked AS (
    SELECT
        * EXCLUDE (numero_contratos),
        rank() OVER (PARTITION BY anio_del_contrato ORDER BY -importe_total) AS rank_no
    FROM {{amount_per_company_and_year}}
    WHERE nif_del_adjudicatario IS NOT NULL
)
SELECT
    ranked.*,
    earlier.importe_total AS previous_total,
    earlier.rank_no AS previous_rank,
    earlier.rank_no - ranked.rank_no AS places_gained
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.nif_del_adjudicatario = ranked.nif_del_adjudicatario
    AND earlier.anio_del_contrato = ranked.anio_del_contrato - 1
