WITH listed AS (
    SELECT
        filename,
        places,
        unnest(records[2:]) AS fields,
        unnest(generate_series(1, data_rows)) AS row_number
    FROM {{opened_downloads}}
    WHERE is_current AND list_count(places) = 18
)
SELECT
    filename,
    row_number,
    text[1] AS tipo_de_publicacion,
    text[2] AS estado,
    text[3] AS entidad_adjudicadora,
    text[4] AS no_expediente,
    text[5] AS referencia,
    text[6] AS titulo_del_contrato,
    text[7] AS tipo_de_contrato,
    text[8] AS procedimiento_de_adjudicacion,
    text[9] AS presupuesto_de_licitacion,
    text[10] AS no_de_ofertas,
    text[11] AS resultado,
    text[12] AS nif_del_adjudicatario,
    text[13] AS adjudicatario,
    text[14] AS fecha_del_contrato,
    text[15] AS importe_de_adjudicacion,
    text[16] AS importe_de_las_modificaciones,
    text[17] AS importe_de_las_prorrogas,
    text[18] AS importe_de_la_liquidacion
FROM (SELECT *, list_transform(places, lambda place: nullif(fields[place], '')) AS text FROM listed)
