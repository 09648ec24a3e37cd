-- uses: fact_measures
SELECT
    clinic_id, month_start,
    available_slots, booked_slots, unused_slots, no_show_appointments, no_show_rate,
    cancellation_rate, utilization_rate, avg_wait_time_days, revenue_leakage
FROM fact_measures
WHERE grain = 'clinic month'
