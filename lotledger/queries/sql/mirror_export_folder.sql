SELECT filename, row_number, nullif(COLUMNS(* EXCLUDE (filename, row_number)), '')
FROM raw_contracts
WHERE ends_with(filename, '.csv')
    AND NOT list_has_any(string_split(filename, '/'), ['', '.', '..'])
