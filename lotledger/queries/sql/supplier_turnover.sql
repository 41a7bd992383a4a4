WITH histories AS (
    SELECT
        *,
        list(anio_del_contrato) OVER (PARTITION BY adjudicador, nif_del_adjudicatario) AS seen,
        anio_del_contrato = list_min(seen) AS is_new,
        list_contains(seen, anio_del_contrato - 1) AS is_retained
    FROM {{supplier_years}}
)
SELECT
    adjudicador, anio_del_contrato,
    count(*) AS companies,
    count(*) FILTER (is_new) AS new_companies,
    count(*) FILTER (is_retained) AS retained_companies,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_companies,
    coalesce(sum(spent) FILTER (is_new), 0)::DOUBLE AS new_total
FROM histories
GROUP BY ALL
