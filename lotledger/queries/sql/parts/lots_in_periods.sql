-- Each past lot that "select all" lets through, once for each grain.
SELECT *, date_trunc(grain, fecha_del_contrato)::DATE AS period_start
FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS grain FROM {{past_lots}})
WHERE tipo_de_publicacion IS NOT NULL
