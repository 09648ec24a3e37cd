-- uses: fact_measures
SELECT
    doctor_id, month_start, available_slots, booked_slots, utilization_rate, no_show_rate,
    revenue_leakage, prior_month,
    (utilization_rate - prior_rate)::DECIMAL(18, 4) AS utilization_point_change,
    (round(10000 * (revenue_leakage - earlier) / nullif(earlier, 0)) / 1e4)::DECIMAL(18, 4)
        AS revenue_leakage_mom_change
FROM fact_measures
ASOF LEFT JOIN (
    SELECT doctor_id, month_start prior_month, utilization_rate prior_rate, revenue_leakage earlier
    FROM fact_measures
) AS before (doctor) ON doctor_id = doctor AND month_start > prior_month
WHERE grain = 'doctor month'
