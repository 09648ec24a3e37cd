-- uses: appointments_clean
SELECT
    specialty_id, booked_at::DATE + waited::INT AS backlog_date, count(*) AS waiting_appointments,
    sum(expected_fee)::DECIMAL(18, 2) AS waiting_revenue,
    (round(10 * sum(waited) / count(*)) / 10)::DECIMAL(18, 1) AS avg_days_waited
FROM (SELECT *, unnest(range(booking_lead_days)) AS waited FROM appointments_clean)
GROUP BY ALL
