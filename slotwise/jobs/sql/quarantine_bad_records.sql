-- uses: record_faults
WITH RECURSIVE sound AS (
    FROM csv_values WHERE line_id IN (SELECT line_id FROM record_faults WHERE fault IS NULL)
),
repeats AS (
    SELECT line_id
    FROM sound
    WHERE is_key
    QUALIFY line_no > min(line_no) OVER (PARTITION BY delivery_id, column_name, key_value)
),
links AS (
    SELECT child.line_id, parent.line_id AS parent_line
    FROM (FROM sound WHERE is_reference) AS child
    LEFT JOIN (FROM sound WHERE is_key AND line_id NOT IN (FROM repeats)) AS parent
        USING (delivery_id, column_name, key_value)
),
orphans (orphan_line) AS (
    SELECT line_id FROM links WHERE parent_line IS NULL
    UNION SELECT line_id FROM links JOIN orphans ON parent_line = orphan_line
)
SELECT *
FROM (
    SELECT
        line_id, delivery_id, table_name,
        CASE
            WHEN line_id IN (FROM repeats) THEN 'duplicate_key'
            WHEN line_id IN (FROM orphans) THEN 'orphan'
            ELSE fault
        END AS reason,
        line_text
    FROM record_faults
)
WHERE reason IS NOT NULL
