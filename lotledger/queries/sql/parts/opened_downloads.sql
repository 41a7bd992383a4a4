-- Each download's records as lists of fields, and the places of the portal's 18 headers in it.
WITH cut AS (
    SELECT
        * EXCLUDE (content),
        regexp_replace(content, '^\x{FEFF}', '')
            .regexp_extract_all('("([^"]|"")*")?[^;\r\n]*(;("([^"]|"")*")?[^;\r\n]*)*')
            .list_filter(lambda record: record <> '')
            .list_transform(lambda record: list_transform(
                regexp_extract_all(';' || record, ';(("([^"]|"")*")?[^;]*)', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            )) AS records
    FROM (SELECT DISTINCT * FROM export_files)
)
SELECT
    *,
    coalesce(records[1], []) AS header,
    -- The headers that the portal prints.
    [
        'Tipo de Publicación', 'Estado', 'Entidad Adjudicadora', 'Nº Expediente', 'Referencia',
        'Título del contrato', 'Tipo de contrato', 'Procedimiento de adjudicación',
        'Presupuesto de licitación', 'Nº de ofertas', 'Resultado', 'NIF del adjudicatario',
        'Adjudicatario', 'Fecha del contrato', 'Importe de adjudicación',
        'Importe de las modificaciones', 'Importe de las prórrogas', 'Importe de la liquidación'
    ] AS expected,
    list_transform(expected, lambda text: list_position(records[1], text)) AS places,
    greatest(len(records) - 1, 0) AS data_rows,
    download_id = first_value(download_id)
        OVER (PARTITION BY filename ORDER BY fetched_at DESC, download_id DESC) AS is_current
FROM cut
