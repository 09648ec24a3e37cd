-- uses: appointments_clean
SELECT
    booking_lead_days, count(*) AS appointments,
    (round(10000 * sum(is_no_show) / count(*)) / 1e4)::DECIMAL(18, 4) AS no_show_rate
FROM appointments_clean
GROUP BY ALL
