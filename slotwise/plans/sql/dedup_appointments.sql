SELECT DISTINCT ON (appointment_id, slot_id, patient_id, booked_at) *
FROM appointments_raw
ORDER BY
    expected_fee IS NULL, coalesce(trim(payment_status, ' '), '') = '',
    appointment_status, cancellation_reason, payment_status, expected_fee, source_channel
