-- uses: declared_columns
SELECT * EXCLUDE (max_length)
FROM declared_columns
NATURAL JOIN (
    FROM (
        SELECT 'clinics' AS table_name, count(COLUMNS(*)) FROM clinics
        UNION ALL BY NAME SELECT 'specialties' AS table_name, count(COLUMNS(*)) FROM specialties
        UNION ALL BY NAME SELECT 'doctors' AS table_name, count(COLUMNS(*)) FROM doctors
        UNION ALL BY NAME SELECT 'patients' AS table_name, count(COLUMNS(*)) FROM patients
        UNION ALL BY NAME SELECT 'slots' AS table_name, count(COLUMNS(*)) FROM slots
        UNION ALL BY NAME
        SELECT 'appointments_raw' AS table_name, count(COLUMNS(*)) FROM appointments_raw
    ) UNPIVOT (filled_values FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
