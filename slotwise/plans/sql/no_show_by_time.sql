-- uses: appointments_clean
SELECT
    weekday_name, time_block,
    count(*) AS appointments,
    count(*) FILTER (is_no_show) AS no_show_appointments,
    (round(10000 * no_show_appointments / appointments) / 1e4)::DECIMAL(18, 4) AS no_show_rate
FROM appointments_clean
GROUP BY 1, 2
HAVING count(*) >= 100
