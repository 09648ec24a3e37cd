SELECT
    typed AS raw_payment_status,
    if(trim(typed, ' ') <> '', lower(trim(typed, ' ')), 'unknown') AS payment_status,
    count(*) AS feed_rows
FROM (SELECT payment_status AS typed FROM appointments_raw)
GROUP BY typed
