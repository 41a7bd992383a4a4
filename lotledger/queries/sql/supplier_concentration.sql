WITH shares AS (
    SELECT
        *,
        spent::DOUBLE / (sum(spent) OVER (PARTITION BY adjudicador, anio_del_contrato))::DOUBLE
            AS part
    FROM {{supplier_years}}
    WHERE spent > 0
)
SELECT
    adjudicador, anio_del_contrato,
    count(*) AS companies,
    sum(spent)::DOUBLE AS importe_total,
    100 * max(part) AS top_share_pct,
    10000 * sum(part * part) AS concentration
FROM shares
GROUP BY ALL
