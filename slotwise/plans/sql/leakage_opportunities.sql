-- The area, issue and recommendation are the fixed wording of the management report.
-- uses: clinic_performance
SELECT
    'Revenue leakage' AS opportunity_area,
    clinic_name || ' lost revenue' AS business_issue,
    'revenue_leakage' AS metric_name,
    revenue_leakage::DECIMAL(22, 4) AS metric_value,
    revenue_leakage::DECIMAL(22, 4) AS priority_score,
    'Prioritize waitlists and deposits where lost revenue is highest.' AS recommendation
FROM clinic_performance
