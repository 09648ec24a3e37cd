-- uses: record_faults
SELECT
    delivery_id, table_name, count(*) AS records,
    count(*) - count(fields) AS malformed_records,
    count(*) FILTER (any_unfit) AS unfit_records,
    count(*) FILTER (NOT any_unfit) AS loaded_rows,
    ifnull(sum(empty_fields) FILTER (NOT any_unfit), 0)::BIGINT AS null_fields
FROM record_faults
GROUP BY ALL
