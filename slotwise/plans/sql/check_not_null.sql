-- uses: csv_values
SELECT table_name, column_name AS constraint_name, count(line_id) FILTER (value IS NULL) violations
FROM declared_columns LEFT JOIN csv_values USING (table_name, column_name, is_required)
WHERE is_required
GROUP BY ALL
