-- uses: fact_measures
SELECT
    month_start,
    total_slots, available_slots, booked_slots, unused_slots, total_appointments,
    attended_appointments, no_show_appointments,
    cancelled_appointments, late_cancelled_appointments,
    no_show_rate, cancellation_rate, late_cancellation_rate, utilization_rate,
    avg_wait_time_days, avg_booking_lead_days, revenue_leakage,
    (round(10000 * (revenue_leakage - earlier) / nullif(earlier, 0)) / 1e4)::DECIMAL(18, 4)
        AS revenue_leakage_mom_change
FROM fact_measures
ASOF LEFT JOIN (
    SELECT month_start AS month, revenue_leakage AS earlier FROM fact_measures WHERE grain = 'month'
) ON month_start > month
WHERE grain = 'month'
