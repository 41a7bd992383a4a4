FROM {{all_companies}}
