-- uses: appointments_clean
SELECT
    specialty_id, specialty_name, expected_fee, count(*) AS appointments,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
FROM appointments_clean
SEMI JOIN (FROM dedup_appointments WHERE expected_fee IS NULL)
    USING (appointment_id, slot_id, patient_id, booked_at)
GROUP BY ALL
