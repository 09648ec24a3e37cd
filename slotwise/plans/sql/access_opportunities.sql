-- The area, issue and recommendation are the fixed wording of the management report.
-- uses: specialty_performance
SELECT
    'Patient access' AS opportunity_area,
    specialty_name || ' average waiting time' AS business_issue,
    'avg_wait_time_days' AS metric_name,
    avg_wait_time_days::DECIMAL(22, 4) AS metric_value,
    (avg_wait_time_days * total_appointments)::DECIMAL(22, 4) AS priority_score,
    'Shift capacity toward specialties with long waiting times.' AS recommendation
FROM specialty_performance
