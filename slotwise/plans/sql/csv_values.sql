-- Each field of each well-formed record: its value, whether that is unfit, and its form as a key.
-- uses: csv_records
SELECT
    *,
    regexp_full_match(value, '-?\d+') AS is_integer,
    value IS NOT NULL AND NOT CASE data_type
        WHEN 'string' THEN length(value) <= max_length
        WHEN 'bigint' THEN is_integer AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'int' THEN is_integer AND try_cast(value AS INT) IS NOT NULL
        WHEN 'tinyint' THEN is_integer AND try_cast(value AS TINYINT) IS NOT NULL
        WHEN 'decimal(8,2)' THEN regexp_full_match(value, '-?\d{1,6}(\.\d\d?)?')
        ELSE value >= '0001' AND try_cast(value[:10] AS DATE) IS NOT NULL AND regexp_full_match(
            value,
            '\d{4}-\d\d-\d\d' || if(data_type = 'date', '', ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        )
    END AS unfit,
    CASE
        WHEN unfit THEN NULL
        WHEN data_type = 'bigint' THEN try_cast(value AS BIGINT)::VARCHAR
        ELSE strip_accents(lower(value))
    END AS key_value,
    column_name = 'specialty_name' OR column_position = 1 AND table_name <> 'appointments_raw'
        AS is_key,
    column_position > 1 AND suffix(column_name, '_id') AS is_reference
FROM (
    SELECT *, nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '') AS value
    FROM (
        SELECT
            * EXCLUDE (fields, line_text),
            unnest(fields) AS field, generate_subscripts(fields, 1) AS column_position
        FROM csv_records
    )
)
JOIN declared_columns USING (table_name, column_position)
