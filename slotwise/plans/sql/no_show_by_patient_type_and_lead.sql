-- uses: appointments_clean
SELECT
    patient_type, booking_lead_days > 21 AS long_lead,
    count(*) AS appointments,
    count(*) FILTER (is_no_show) AS no_show_appointments,
    (round(10000 * no_show_appointments / appointments) / 1e4)::DECIMAL(18, 4) AS no_show_rate,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
FROM appointments_clean
GROUP BY 1, 2
