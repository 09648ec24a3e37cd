-- uses: appointments_clean
WITH pairs AS (
    SELECT
        specialty_name, clinic_name,
        count(*) AS appointments,
        count(*) FILTER (is_no_show) AS no_show_appointments,
        (round(10000 * no_show_appointments / appointments) / 1e4)::DECIMAL(18, 4) AS no_show_rate
    FROM appointments_clean
    GROUP BY 1, 2
    HAVING count(*) >= 80
)
SELECT *, (SELECT 1 + count(*)::INT FROM pairs WHERE no_show_rate > own.no_show_rate) no_show_rank
FROM pairs AS own
