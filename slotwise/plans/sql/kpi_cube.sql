-- uses: fact_measures
SELECT
    month_start, clinic_id, specialty_id,
    available_slots, booked_slots, unused_slots, no_show_appointments, no_show_rate,
    cancellation_rate, utilization_rate, avg_wait_time_days, revenue_leakage
FROM fact_measures
WHERE grain <> 'doctor month' AND total_slots > 0
