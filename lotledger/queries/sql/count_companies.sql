SELECT numero_adjudicatarios FROM {{home_counts}}
