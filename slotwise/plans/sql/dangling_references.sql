-- uses: csv_values
SELECT delivery_id, table_name, column_name, key_value
FROM csv_values
ANTI JOIN (FROM csv_values WHERE is_key) AS parents USING (delivery_id, column_name, key_value)
WHERE is_reference AND key_value IS NOT NULL
