-- uses: standardize_status, standardize_channel
SELECT
    booked_at::DATE AS booking_date, channel.source_channel, count(*) AS raw_rows,
    count(*) FILTER (ifnull(trim(raw_status, ' '), '') = '') AS missing_status,
    count(*) FILTER (ifnull(trim(payment_status, ' '), '') = '') AS missing_payment_status,
    count(*) - count(expected_fee) AS missing_expected_fee,
    count(*) FILTER (status.appointment_status = 'unknown') AS unknown_status,
    count(*) - count(slot_date) AS without_slot,
    count(*) - count(patient_type) AS without_patient
FROM appointments_raw AS feed
JOIN standardize_status AS status ON raw_status IS NOT DISTINCT FROM feed.appointment_status
JOIN standardize_channel AS channel ON raw_channel IS NOT DISTINCT FROM feed.source_channel
LEFT JOIN slots USING (slot_id)
LEFT JOIN patients USING (patient_id)
GROUP BY 1, 2
