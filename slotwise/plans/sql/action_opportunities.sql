-- uses: no_show_opportunities, leakage_opportunities
-- uses: utilization_opportunities, access_opportunities
SELECT (row_number() OVER by_priority)::INT AS priority_rank, * EXCLUDE (priority_score)
FROM (
    FROM no_show_opportunities UNION ALL FROM leakage_opportunities
    UNION ALL FROM utilization_opportunities UNION ALL FROM access_opportunities
)
WINDOW by_priority AS (ORDER BY -priority_score, opportunity_area, business_issue, metric_value)
