FROM {{contracts_by_date}}
