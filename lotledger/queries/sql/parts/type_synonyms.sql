-- Spellings of contract types, and the standard category that each one stands for.
FROM (
    VALUES
        ('Suministro', 'Suministros'),
        ('servicios', 'Servicios'),
        ('Servicio', 'Servicios'),
        ('Concesión de servicios', 'Servicios'),
        ('Concesión de obras', 'Obras')
) AS synonyms (cleaned_type, category)
