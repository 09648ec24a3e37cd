-- What is wrong with each record by itself.
-- uses: csv_values
SELECT
    *,
    CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN lacks_required THEN 'missing_required'
        WHEN any_unfit THEN 'unfit_value'
    END AS fault
FROM csv_records
LEFT JOIN (
    SELECT
        line_id, bool_or(unfit) AS any_unfit, count(*) - count(value) AS empty_fields,
        bool_or(is_required AND value IS NULL) AS lacks_required,
        list(value ORDER BY column_position) AS texts
    FROM csv_values
    GROUP BY line_id
) USING (line_id)
