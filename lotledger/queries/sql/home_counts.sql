SELECT
    nullif(count(*), 0) AS numero_contratos,
    sum(importe_total)::DOUBLE AS importe_total,
    (SELECT count(DISTINCT [nif_del_adjudicatario])::INT FROM awarded_lots) AS numero_adjudicatarios
FROM {{past_lots}}
