SELECT DISTINCT tipo_de_contrato FROM {{past_lots}}
