-- First loads and reloads together, with each file's folder and month.
SELECT
    filename,
    row_number,
    reload_id,
    * EXCLUDE (filename, row_number, reload_id),
    array_to_string(string_split(filename, '/')[:-2], '/') AS folder,
    regexp_extract(string_split(filename, '/')[-1], '^contracts_(\d{4}-(0[1-9]|1[0-2]))', 1)
        AS month
FROM (FROM raw_contracts UNION ALL BY NAME FROM raw_reloads)
