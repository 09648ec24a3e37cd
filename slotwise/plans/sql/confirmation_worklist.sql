-- uses: appointments_clean
WITH history AS (FROM appointments_clean WHERE slot_date < DATE '2025-12-01'),
risky AS (
    SELECT specialty_id
    FROM history
    GROUP BY specialty_id
    HAVING count(*) >= 500 AND avg(is_no_show) > (SELECT avg(is_no_show) FROM history)
)
SELECT *
FROM (
    SELECT
        appointment_id, slot_id, patient_id, booked_at, clinic_id, specialty_id, slot_date,
        expected_fee, specialty_id IN (FROM risky) AS high_risk_specialty,
        patient_type = 'first_time' AS first_time, booking_lead_days > 21 AS long_lead
    FROM appointments_clean
    WHERE booked_at < DATE '2025-12-01' AND slot_date >= DATE '2025-12-01'
)
WHERE high_risk_specialty OR first_time OR long_lead
