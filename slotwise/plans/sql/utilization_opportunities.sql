-- The area, issue and recommendation are the fixed wording of the management report.
-- uses: doctor_utilization
SELECT
    'Low utilization' AS opportunity_area,
    doctor_name || ' utilization at ' || clinic_name AS business_issue,
    'utilization_rate' AS metric_name,
    utilization_rate::DECIMAL(22, 4) AS metric_value,
    ((available_slots - booked_slots) * average_fee)::DECIMAL(22, 4) AS priority_score,
    'Review schedule mix, weak time blocks and local demand.' AS recommendation
FROM doctor_utilization
WHERE utilization_rate < 0.65
