-- The enclosing statement's `lots`, with money as doubles.
SELECT * REPLACE (
    presupuesto_de_licitacion::DOUBLE AS presupuesto_de_licitacion,
    importe_de_adjudicacion::DOUBLE AS importe_de_adjudicacion,
    importe_de_las_modificaciones::DOUBLE AS importe_de_las_modificaciones,
    importe_de_las_prorrogas::DOUBLE AS importe_de_las_prorrogas,
    importe_de_la_liquidacion::DOUBLE AS importe_de_la_liquidacion,
    importe_total::DOUBLE AS importe_total
)
FROM lots
