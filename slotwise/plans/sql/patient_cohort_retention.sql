-- uses: appointments_clean
WITH visits AS (
    SELECT *, date_trunc('month', min(slot_date) OVER (PARTITION BY patient_id))::DATE cohort_month
    FROM appointments_clean
    WHERE is_attended
)
SELECT *, (round(10000 * active_patients / cohort_patients) / 1e4)::DECIMAL(18, 4) AS retention_rate
FROM (
    SELECT
        cohort_month, patient_type, datediff('month', cohort_month, slot_date)::INT AS months_since,
        count(DISTINCT patient_id) AS active_patients
    FROM visits
    GROUP BY ALL
)
NATURAL JOIN (
    SELECT cohort_month, patient_type, count(DISTINCT patient_id) AS cohort_patients
    FROM visits
    GROUP BY ALL
)
