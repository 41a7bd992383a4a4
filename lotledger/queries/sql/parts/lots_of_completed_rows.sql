-- The fact table made of the enclosing statement's `completed`.
SELECT
    tipo_de_publicacion, estado, adjudicador_raiz, adjudicador, no_expediente, referencia,
    titulo_del_contrato, procedimiento_de_adjudicacion, presupuesto_de_licitacion, no_de_ofertas,
    resultado, fecha_del_contrato, nif_del_adjudicatario, adjudicatario, importe_de_adjudicacion,
    importe_de_las_modificaciones, importe_de_las_prorrogas, importe_de_la_liquidacion,
    importe_total, lote,
    coalesce(category, cleaned_type, 'Desconocido') AS tipo_de_contrato_normalized,
    coalesce(category, cleaned_type, 'Desconocido') AS tipo_de_contrato,
    md5(concat(
        no_expediente, '|', referencia, '|', titulo_del_contrato, '|',
        nif_del_adjudicatario, '|', lote
    )) AS contract_id
FROM completed LEFT JOIN {{type_synonyms}} USING (cleaned_type)
WHERE year(fecha_del_contrato) > 2020 AND importe_total <> 0
