SELECT DISTINCT tipo_de_publicacion FROM {{past_lots}}
