SELECT numero_contratos FROM {{home_counts}}
