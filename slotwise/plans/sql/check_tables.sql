-- uses: declared_columns
WITH cells AS (
    FROM (
        SELECT 'clinics' AS table_name, COLUMNS(*)::VARCHAR FROM clinics
        UNION ALL BY NAME SELECT 'specialties' AS table_name, COLUMNS(*)::VARCHAR FROM specialties
        UNION ALL BY NAME SELECT 'doctors' AS table_name, COLUMNS(*)::VARCHAR FROM doctors
        UNION ALL BY NAME SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM patients
        UNION ALL BY NAME SELECT 'slots' AS table_name, COLUMNS(*)::VARCHAR FROM slots
        UNION ALL BY NAME
        SELECT 'appointments_raw' AS table_name, COLUMNS(*)::VARCHAR FROM appointments_raw
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
checked AS (
    SELECT
        *, strip_accents(lower(value)) AS folded,
        column_position = 1 AND table_name <> 'appointments_raw' AS is_id,
        count(value) OVER (PARTITION BY table_name, column_name, folded) AS holders,
        bool_or(is_id) OVER (PARTITION BY column_name, value) AS has_parent
    FROM declared_columns LEFT JOIN cells USING (table_name, column_name)
)
SELECT
    table_name, column_name AS constraint_name,
    count(cells.table_name) FILTER (value IS NULL) AS violations, 'not_null' AS kind
FROM declared_columns LEFT JOIN cells USING (table_name, column_name)
WHERE is_required
GROUP BY 1, 2
UNION ALL
SELECT table_name, column_name, count(*) FILTER (length(value) > max_length), 'length'
FROM checked
WHERE max_length IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT
    table_name, if(is_id, 'primary_key', 'uk_' || column_name),
    count(DISTINCT folded) FILTER (holders > 1), 'unique'
FROM checked
WHERE is_id OR column_name = 'specialty_name'
GROUP BY 1, 2
UNION ALL
SELECT
    table_name, concat_ws('_', 'fk', table_name, column_name[:-4]),
    count(value) FILTER (NOT has_parent), 'foreign_key'
FROM checked
WHERE column_position > 1 AND suffix(column_name, '_id')
GROUP BY 1, 2
