SELECT * EXCLUDE (folder, month)
FROM {{raw_versions}}
WHERE reload_id IS NULL OR month BETWEEN '2023-01' AND '2025-02'
QUALIFY reload_id IS NOT DISTINCT FROM max(reload_id) OVER (PARTITION BY folder, month)
