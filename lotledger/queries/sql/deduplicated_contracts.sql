WITH copies AS (
    SELECT filename, first_row, last_row
    FROM {{repeated_contracts}} JOIN {{record_groups}} USING (filename)
    WHERE row_number = first_row
),
originals AS (
    SELECT given.*
    FROM raw_contracts AS given
    ANTI JOIN copies
        ON copies.filename = given.filename AND given.row_number BETWEEN first_row AND last_row
),
raw AS (FROM originals),
lots AS {{lots_of_raw_rows}}
FROM {{published_lots}}
