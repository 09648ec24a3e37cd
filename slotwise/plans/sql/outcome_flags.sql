-- uses: appointments_clean
SELECT
    appointment_status, is_no_show, is_cancelled, is_late_cancelled, is_attended,
    count(*) AS appointments
FROM appointments_clean
GROUP BY ALL
