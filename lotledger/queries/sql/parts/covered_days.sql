-- Every day that a downloaded file's name stands for.
WITH names AS (
    SELECT DISTINCT
        filename,
        array_to_string(string_split(filename, '/')[:-2], '/') AS folder,
        string_split(filename, '/')[-1] AS name,
        try_cast(regexp_extract(name, '^contracts_(\d{4}-\d\d)', 1) || '-01' AS DATE) AS month
    FROM export_files
),
dated AS (
    SELECT *, month + unnest(range(day(last_day(month))))::INT AS createddate
    FROM names
    WHERE year(month) > 0
)
SELECT folder, filename, createddate AS covered
FROM {{sliced_days}}
WHERE name IN (month_slice.slice_name || '.csv', week_slice.slice_name || '.csv')
    OR regexp_full_match(
        name, month_slice.slice_name || strftime(createddate, '-part[0-9]-day%d[.]csv')
    )
