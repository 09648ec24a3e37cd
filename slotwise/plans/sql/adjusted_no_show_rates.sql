-- uses: appointments_clean
SELECT
    doctor_id, count(*) AS appointments, count(*) FILTER (is_no_show) AS no_show_appointments,
    sum(rate) AS expected_no_shows, sum(is_no_show) / nullif(sum(rate), 0) AS observed_to_expected
FROM (
    SELECT
        *,
        avg(is_no_show) OVER (PARTITION BY specialty_id, patient_type, booking_lead_days > 21) rate
    FROM appointments_clean
)
GROUP BY doctor_id
