WITH raw AS (FROM raw_contracts)
SELECT
    array_to_string(levels[:depth], '··>') AS node_path,
    depth,
    count(*) AS lots,
    sum(importe_total)::DOUBLE AS importe_total,
    coalesce(sum(importe_total) FILTER (depth = len(levels)), 0)::DOUBLE AS direct_total
FROM (SELECT *, unnest(generate_series(1, len(levels))) AS depth FROM {{completed_rows}})
WHERE year(fecha_del_contrato) > 2020 AND importe_total <> 0
GROUP BY node_path, depth
