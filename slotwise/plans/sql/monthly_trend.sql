-- uses: monthly_kpis
SELECT
    own.month_start, own.total_appointments, own.no_show_rate, own.revenue_leakage,
    earlier.no_show_rate AS prior_month_no_show_rate,
    (own.no_show_rate - earlier.no_show_rate)::DECIMAL(18, 4) AS no_show_rate_point_change,
    earlier.revenue_leakage AS prior_month_revenue_leakage,
    own.revenue_leakage_mom_change
FROM monthly_kpis AS own
ASOF LEFT JOIN monthly_kpis AS earlier ON own.month_start > earlier.month_start
