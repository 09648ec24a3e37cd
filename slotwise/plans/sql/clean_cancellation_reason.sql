SELECT
    raw_reason,
    if(trim(raw_reason, ' ') <> '', trim(raw_reason, ' '), 'not_applicable') AS cancellation_reason,
    count(*) AS feed_rows
FROM (SELECT cancellation_reason AS raw_reason FROM appointments_raw)
GROUP BY raw_reason
