-- uses: appointments_clean
WITH pairs (specialty_name, clinic_name, appointments, revenue_leakage) AS (
    SELECT specialty_name, clinic_name, count(*), sum(revenue_lost)::DECIMAL(18, 2)
    FROM appointments_clean
    GROUP BY ALL
)
SELECT
    *,
    (SELECT 1 + count(*)::INT FROM pairs WHERE revenue_leakage > own.revenue_leakage) leakage_rank
FROM pairs AS own
