SELECT *, year(fecha_del_contrato) AS anio_del_contrato FROM awarded_lots
