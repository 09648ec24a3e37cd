-- uses: csv_values
SELECT table_name, column_name AS constraint_name, count(*) FILTER (unfit) AS violations
FROM declared_columns LEFT JOIN csv_values USING (table_name, column_name)
GROUP BY ALL
