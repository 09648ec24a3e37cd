-- uses: appointments_clean
SELECT
    patient_id, count(*) AS appointments, count(*) FILTER (is_no_show) AS no_show_appointments,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage,
    min(slot_date) FILTER (is_no_show) AS first_no_show_date,
    max(slot_date) FILTER (is_no_show) AS last_no_show_date
FROM appointments_clean
GROUP BY patient_id
HAVING sum(is_no_show) >= 2
