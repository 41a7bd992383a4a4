-- Builds every state in full, as files whose names start with the state's number.
WITH states AS (
    SELECT reload_id AS made_by, row_number() OVER (ORDER BY reload_id NULLS FIRST) AS state
    FROM (SELECT reload_id FROM raw_reloads UNION SELECT NULL)
),
raw AS (
    SELECT * EXCLUDE (reload_id, folder, month, made_by, state)
        REPLACE (state || '/' || filename AS filename)
    FROM {{raw_versions}}
    JOIN states ON reload_id IS NULL OR (month <> '' AND reload_id <= made_by)
    QUALIFY reload_id IS NOT DISTINCT FROM max(reload_id) OVER (PARTITION BY state, folder, month)
),
facts AS (
    SELECT
        no_expediente, referencia, titulo_del_contrato,
        split_part(filename, '/', 1)::BIGINT AS state,
        count(*) AS lots,
        count(DISTINCT nif_del_adjudicatario) AS companies,
        min(fecha_del_contrato) AS first_date,
        sum(importe_total) AS total
    FROM {{completed_rows}}
    WHERE year(fecha_del_contrato) >= 2021 AND importe_total <> 0
        AND coalesce(no_expediente, referencia) IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT * EXCLUDE (state), min(state) AS first_state, max(state) + 1 AS next_state
    FROM (
        SELECT *, state - row_number() OVER (
            PARTITION BY
                no_expediente, referencia, titulo_del_contrato, lots, companies, first_date, total
            ORDER BY state
        ) AS run
        FROM facts
    )
    GROUP BY ALL
)
SELECT
    no_expediente, referencia, titulo_del_contrato,
    row_number() OVER versions AS version,
    began.made_by AS valid_from,
    ended.made_by AS valid_to,
    CASE
        WHEN lead(first_state) OVER versions = next_state THEN 'amended'
        WHEN ended.state IS NOT NULL THEN 'withdrawn'
    END AS ended_by,
    lots, companies, first_date, total::DOUBLE AS importe_total
FROM runs
JOIN states AS began ON began.state = first_state
LEFT JOIN states AS ended ON ended.state = next_state
WINDOW versions AS (
    PARTITION BY no_expediente, referencia, titulo_del_contrato ORDER BY first_state
)
