SELECT *
FROM (
    VALUES
        ('clinics', (SELECT count(*) FROM clinics)),
        ('specialties', (SELECT count(*) FROM specialties)),
        ('doctors', (SELECT count(*) FROM doctors)),
        ('patients', (SELECT count(*) FROM patients)),
        ('slots', (SELECT count(*) FROM slots)),
        ('appointments_raw', (SELECT count(*) FROM appointments_raw))
) AS sizes (table_name, row_count)
