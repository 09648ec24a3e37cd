-- Each delivered record with its fields as written, which are null if it is malformed.
-- uses: declared_columns
SELECT
    line_id, delivery_id, table_name, line_no, line_text,
    if(array_to_string(found, ',') = line_text AND len(found) = width, found, NULL) AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS found
    FROM csv_lines
    WHERE line_no > 1 AND line_text <> ''
)
JOIN (SELECT table_name, count(*) AS width FROM declared_columns GROUP BY ALL)
    ON file_name = table_name || '.csv'
