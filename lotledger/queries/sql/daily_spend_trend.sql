WITH types AS (
    SELECT DISTINCT tipo_de_contrato
    FROM {{yearly_lots}}
    WHERE anio_del_contrato BETWEEN 2021 AND 2025
),
calendar AS (
    SELECT
        tipo_de_contrato,
        unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
            AS fecha_del_contrato
    FROM types
),
days AS (
    SELECT
        tipo_de_contrato,
        fecha_del_contrato AS spend_date,
        count(lote) AS lots,
        coalesce(sum(importe_total), 0) AS spent
    FROM calendar LEFT JOIN awarded_lots USING (tipo_de_contrato, fecha_del_contrato)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (spent),
    spent::DOUBLE AS importe_total,
    (sum(spent) OVER (PARTITION BY tipo_de_contrato ORDER BY spend_date ROWS 29 PRECEDING))::DOUBLE
        AS trailing_30_days,
    (sum(spent) OVER (PARTITION BY tipo_de_contrato, year(spend_date) ORDER BY spend_date))::DOUBLE
        AS year_to_date
FROM days
