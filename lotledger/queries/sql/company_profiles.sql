WITH shown AS (SELECT *, nif_del_adjudicatario AS page FROM awarded_lots)
SELECT * RENAME (page AS nif_del_adjudicatario) FROM {{profile_charts}}
