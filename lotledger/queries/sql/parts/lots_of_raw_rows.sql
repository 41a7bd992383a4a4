-- The fact table made of the enclosing statement's `raw`.
WITH completed AS {{completed_rows}}
FROM {{lots_of_completed_rows}}
