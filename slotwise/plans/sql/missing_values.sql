SELECT sum((ifnull(trim(COLUMNS(*), ' '), '') = '')::INT)::BIGINT
FROM (
    SELECT
        appointment_status AS missing_status,
        cancellation_reason AS missing_cancellation_reason,
        payment_status AS missing_payment_status,
        expected_fee::VARCHAR AS missing_expected_fee,
        source_channel AS missing_source_channel
    FROM appointments_raw
)
