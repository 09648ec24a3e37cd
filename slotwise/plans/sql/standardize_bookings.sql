-- uses: dedup_appointments, standardize_status, standardize_channel
-- uses: clean_cancellation_reason, clean_payment_status
SELECT
    appointment_id, slot_id, patient_id, booked_at, status.appointment_status,
    reason.cancellation_reason, payment.payment_status, expected_fee, channel.source_channel
FROM dedup_appointments AS kept
JOIN standardize_status AS status ON raw_status IS NOT DISTINCT FROM kept.appointment_status
JOIN clean_cancellation_reason AS reason ON raw_reason IS NOT DISTINCT FROM kept.cancellation_reason
JOIN clean_payment_status AS payment ON raw_payment_status IS NOT DISTINCT FROM kept.payment_status
JOIN standardize_channel AS channel ON raw_channel IS NOT DISTINCT FROM kept.source_channel
