-- uses: csv_values
SELECT delivery_id, table_name, column_name, key_value
FROM csv_values
WHERE is_key AND key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
