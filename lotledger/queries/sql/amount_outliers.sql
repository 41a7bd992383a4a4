WITH compared AS (
    SELECT
        *,
        count(*) OVER peers AS peer_lots,
        quantile_disc(importe_total, 0.5) OVER peers AS middle
    FROM awarded_lots
    WHERE importe_total > 0
    WINDOW peers AS (PARTITION BY tipo_de_contrato, procedimiento_de_adjudicacion)
)
SELECT
    no_expediente, referencia, titulo_del_contrato, lote,
    importe_total::DOUBLE AS importe_total,
    peer_lots,
    middle::DOUBLE AS peer_median
FROM compared
WHERE peer_lots >= 20 AND compared.importe_total > 20 * middle
