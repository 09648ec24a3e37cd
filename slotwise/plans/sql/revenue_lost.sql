-- uses: appointments_clean
SELECT
    appointment_status, count(*) AS appointments,
    sum(expected_fee)::DECIMAL(18, 2) AS expected_revenue,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
FROM appointments_clean
GROUP BY ALL
