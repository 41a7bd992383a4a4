SELECT
    adjudicador,
    anio_del_contrato,
    row_number() OVER (
        PARTITION BY adjudicador, anio_del_contrato ORDER BY -spent, nif_del_adjudicatario
    ) AS rank_no,
    nif_del_adjudicatario,
    adjudicatario,
    lots,
    spent::DOUBLE AS importe_total
FROM {{supplier_years}} JOIN {{all_companies}} USING (nif_del_adjudicatario)
QUALIFY rank_no <= 5
