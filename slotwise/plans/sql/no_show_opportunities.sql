-- The area, issue and recommendation are the fixed wording of the management report.
-- uses: specialty_performance
SELECT
    'No-show risk' AS opportunity_area,
    specialty_name || ' no-show rate' AS business_issue,
    'no_show_rate' AS metric_name,
    no_show_rate::DECIMAL(22, 4) AS metric_value,
    revenue_leakage::DECIMAL(22, 4) AS priority_score,
    'Add confirmation and reminder rules for high-risk appointment types.' AS recommendation
FROM specialty_performance
WHERE total_appointments >= 500
