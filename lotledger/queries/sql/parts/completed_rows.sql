-- Every row of `raw`, cleaned, with what it inherits from its contract and with its lot number.
WITH opened AS (
    SELECT
        *,
        max(row_number) FILTER (titulo_del_contrato IS NOT NULL)
            OVER (PARTITION BY filename ORDER BY row_number) AS opened_at
    FROM {{cleaned_rows}}
),
inherited AS (
    SELECT
        filename,
        row_number,
        cleaned_type,
        COLUMNS('adjudicatario$|^importe_|^corrected_'),
        arg_max(cleaned_type, row_number) OVER contract AS inherited_type,
        arg_max(
            COLUMNS([
                'tipo_de_publicacion', 'estado', 'levels', 'adjudicador_raiz', 'adjudicador',
                'no_expediente', 'referencia', 'titulo_del_contrato',
                'procedimiento_de_adjudicacion', 'presupuesto_de_licitacion', 'no_de_ofertas',
                'resultado', 'fecha_del_contrato'
            ]),
            row_number
        ) OVER contract
    FROM opened
    WINDOW contract AS (PARTITION BY filename, opened_at ORDER BY row_number)
)
SELECT *, count(*) OVER same_key AS lote
FROM inherited
WINDOW same_key AS (
    PARTITION BY no_expediente, referencia, titulo_del_contrato ORDER BY filename, row_number
)
