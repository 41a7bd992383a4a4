-- The enclosing statement's `dated` rows, each with the coarsest slice under its `row_cap`.
SELECT
    * EXCLUDE (month_slice, week_slice, day_slice),
    CASE
        WHEN count(*) OVER (PARTITION BY row_cap, month_slice) < row_cap THEN month_slice
        WHEN count(*) OVER (PARTITION BY row_cap, week_slice) < row_cap THEN week_slice
        ELSE day_slice
    END AS planned
FROM {{sliced_days}}
