-- uses: appointments_clean, duplicate_candidates
SELECT
    appointment_id, slot_id, patient_id, booked_at, doctor_id, clinic_id, specialty_id, slot_date,
    appointment_status, cancellation_reason, payment_status, source_channel, expected_fee,
    booking_lead_days, revenue_lost, ifnull(duplicate_rows, 1) AS copies
FROM appointments_clean NATURAL LEFT JOIN duplicate_candidates
