WITH raw AS (FROM raw_contracts),
counted AS (
    SELECT
        *,
        count(titulo_del_contrato) OVER (PARTITION BY filename ORDER BY row_number) AS titles
    FROM raw
)
SELECT
    filename,
    count(*) AS data_rows,
    count(*) >= 50000 AS over_cap,
    max(titles) AS contracts,
    count(*) FILTER (titles = 0) AS headless_rows,
    count(a.fecha_del_contrato) - count(b.fecha_del_contrato) AS bad_dates,
    count(a.no_de_ofertas) - count(b.no_de_ofertas) AS bad_bids,
    count(a.presupuesto_de_licitacion) - count(b.presupuesto_de_licitacion)
        + count(a.importe_de_adjudicacion) - count(b.importe_de_adjudicacion)
        + count(a.importe_de_las_modificaciones) - count(b.importe_de_las_modificaciones)
        + count(a.importe_de_las_prorrogas) - count(b.importe_de_las_prorrogas)
        + count(a.importe_de_la_liquidacion) - count(b.importe_de_la_liquidacion) AS bad_amounts
FROM counted AS a JOIN {{cleaned_rows}} AS b USING (filename, row_number)
GROUP BY filename
