WITH raw AS (FROM raw_contracts)
SELECT
    filename, row_number, tipo_de_publicacion, estado, adjudicador_raiz, adjudicador,
    no_expediente, referencia, titulo_del_contrato, procedimiento_de_adjudicacion,
    presupuesto_de_licitacion::DOUBLE AS presupuesto_de_licitacion,
    no_de_ofertas, resultado, fecha_del_contrato
FROM {{completed_rows}}
