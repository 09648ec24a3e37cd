-- uses: appointments_clean
SELECT
    appointment_status, cancellation_reason, payment_status,
    count(*) AS appointments,
    sum(expected_fee)::DECIMAL(18, 2) AS expected_revenue,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage,
    count(*) FILTER (imputed) AS imputed_appointments,
    sum(revenue_lost * imputed::INT)::DECIMAL(18, 2) AS imputed_leakage
FROM appointments_clean
NATURAL JOIN (
    SELECT appointment_id, slot_id, patient_id, booked_at, expected_fee IS NULL AS imputed
    FROM dedup_appointments
)
WHERE is_no_show + is_cancelled = 1
GROUP BY ALL
