-- uses: record_faults, repeated_keys, dangling_references
WITH refused AS (
    SELECT delivery_id FROM record_faults WHERE fault IS NOT NULL
    UNION SELECT delivery_id FROM repeated_keys
    UNION SELECT delivery_id FROM dangling_references
)
SELECT
    delivery_id, table_name, committed, count(line_id) AS records,
    count(line_id) FILTER (committed) AS stored_rows
FROM (
    SELECT
        delivery_id, delivery_id NOT IN (FROM refused) AS committed,
        unnest((SELECT list(DISTINCT table_name) FROM declared_columns)) AS table_name
    FROM (SELECT DISTINCT delivery_id FROM csv_lines)
)
LEFT JOIN csv_records USING (delivery_id, table_name)
GROUP BY ALL
