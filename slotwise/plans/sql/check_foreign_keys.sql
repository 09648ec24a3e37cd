-- uses: dangling_references
SELECT
    table_name, concat_ws('_', 'fk', table_name, column_name[:-4]) AS constraint_name,
    count(key_value) AS violations
FROM declared_columns LEFT JOIN dangling_references USING (table_name, column_name)
WHERE column_position > 1 AND suffix(column_name, '_id')
GROUP BY ALL
