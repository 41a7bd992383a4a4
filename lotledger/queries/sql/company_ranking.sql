WITH page_selections AS (SELECT 0 AS selection_id, [2022, 2023, 2024] AS contract_years)
SELECT rank_no, label AS adjudicatario, importe_total
FROM {{rankings_for_selections}}
WHERE ranking = 'company'
