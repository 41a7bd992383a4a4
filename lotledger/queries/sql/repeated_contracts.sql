WITH raw AS (FROM raw_contracts),
texts AS (
    SELECT
        filename,
        row_number,
        list_value(*COLUMNS(* EXCLUDE (filename, row_number))) AS text,
        count(titulo_del_contrato) OVER (PARTITION BY filename ORDER BY row_number) AS contract
    FROM raw
),
contracts AS (
    SELECT
        filename,
        min(row_number) AS row_number,
        list(text ORDER BY row_number) AS content,
        sum(importe_total) AS total
    FROM texts JOIN {{cleaned_rows}} USING (filename, row_number)
    WHERE contract > 0
    GROUP BY filename, contract
)
SELECT
    filename,
    row_number,
    first_value(filename) OVER copies AS original_filename,
    first_value(row_number) OVER copies AS original_row_number,
    len(content) AS group_rows,
    total::DOUBLE AS importe_total
FROM contracts
WINDOW copies AS (PARTITION BY content ORDER BY filename, row_number)
QUALIFY count(*) OVER copies > 1
