-- Every row of the enclosing statement's `raw`, cleaned by itself. A blank type is null.
WITH read AS (
    SELECT
        filename,
        row_number,
        list_transform(
            [
                presupuesto_de_licitacion, importe_de_adjudicacion, importe_de_las_modificaciones,
                importe_de_las_prorrogas, importe_de_la_liquidacion
            ],
            lambda text: try_cast(
                regexp_extract(
                    translate(text, ',.', '.'), '^\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)\s*$', 1
                ) AS DECIMAL(18, 2)
            )
        ) AS euros,
        list_filter(
            string_split(entidad_adjudicadora, '··>')[:5], lambda level: level <> ''
        ) AS levels,
        try(make_date(
            nullif(regexp_extract(fecha_del_contrato, '\d{4}$'), '0000')::INT,
            list_position(
                -- The month names that the portal uses, from January to December.
                [
                    'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
                    'septiembre', 'octubre', 'noviembre', 'diciembre'
                ],
                lower(regexp_extract(fecha_del_contrato, 'de ([[:alpha:]]+) del', 1))
            ),
            regexp_extract(fecha_del_contrato, '^\d\d?')::INT
        )) AS signed
    FROM raw
)
SELECT
    raw.* REPLACE (
        euros[1] AS presupuesto_de_licitacion,
        euros[2] AS importe_de_adjudicacion,
        euros[3] AS importe_de_las_modificaciones,
        euros[4] AS importe_de_las_prorrogas,
        euros[5] AS importe_de_la_liquidacion,
        try_cast(regexp_extract(no_de_ofertas, '^\s*([-+]?\d+)\s*$', 1) AS BIGINT) AS no_de_ofertas,
        if(regexp_matches(fecha_del_contrato, '\d de [[:alpha:]]+ del \d{4}'), signed, NULL)
            AS fecha_del_contrato,
        upper(nif_del_adjudicatario).regexp_replace('[^A-Z0-9]', '').trim(' ' || chr(160))
            AS nif_del_adjudicatario,
        upper(adjudicatario).regexp_replace('\s+', ' ').regexp_replace(' \t', ' ')
            .trim(' ' || chr(160)) AS adjudicatario
    ),
    coalesce(list_sum(euros[2:]), 0) AS importe_total,
    levels,
    string_split(entidad_adjudicadora, '··>')[1] AS adjudicador_raiz,
    levels[-1] AS adjudicador,
    nullif(trim(upper(tipo_de_contrato[1]) || lower(tipo_de_contrato[2:]), ' ' || chr(160)), '')
        AS cleaned_type,
    upper(raw.nif_del_adjudicatario).regexp_replace('[^A-Z0-9]', '', 'g') AS corrected_id,
    upper(raw.adjudicatario).regexp_replace('\s+', ' ', 'g').trim(' ' || chr(160)) AS corrected_name
FROM raw JOIN read USING (filename, row_number)
