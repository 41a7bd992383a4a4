SELECT DISTINCT year(fecha_del_contrato) AS anio FROM {{past_lots}}
