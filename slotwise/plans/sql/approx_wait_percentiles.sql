-- uses: appointments_clean
SELECT
    specialty_id, clinic_id, len(waits) AS appointments,
    waits[ceil(0.50 * len(waits))::INT] AS p50_days,
    waits[ceil(0.90 * len(waits))::INT] AS p90_days,
    waits[ceil(0.99 * len(waits))::INT] AS p99_days
FROM (
    SELECT specialty_id, clinic_id, list_sort(list(wait_time_days)) AS waits
    FROM appointments_clean
    GROUP BY specialty_id, ROLLUP (clinic_id)
)
