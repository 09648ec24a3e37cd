-- uses: repeated_keys
SELECT
    table_name, if(column_position = 1, 'primary_key', 'uk_' || column_name) AS constraint_name,
    count(key_value) AS violations
FROM declared_columns LEFT JOIN repeated_keys USING (table_name, column_name)
WHERE column_name = 'specialty_name' OR column_position = 1 AND table_name <> 'appointments_raw'
GROUP BY ALL
