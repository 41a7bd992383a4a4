WITH raw AS (FROM raw_contracts),
completed AS (
    SELECT * REPLACE (
        corrected_id AS nif_del_adjudicatario,
        corrected_name AS adjudicatario,
        inherited_type AS cleaned_type
    )
    FROM {{completed_rows}}
),
lots AS {{lots_of_completed_rows}}
FROM {{published_lots}}
