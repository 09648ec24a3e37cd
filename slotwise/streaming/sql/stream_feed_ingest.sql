-- uses: record_faults
SELECT
    line_id, delivery_id,
    try_cast(texts[1] AS BIGINT) AS appointment_id,
    try_cast(texts[2] AS BIGINT) AS slot_id,
    try_cast(texts[3] AS BIGINT) AS patient_id,
    try_cast(texts[4] AS TIMESTAMP) AS booked_at,
    texts[5] AS appointment_status, texts[6] AS cancellation_reason, texts[7] AS payment_status,
    try_cast(texts[8] AS DECIMAL(8, 2)) AS expected_fee,
    texts[9] AS source_channel
FROM record_faults
WHERE table_name = 'appointments_raw' AND fault IS NULL
