-- Every measure for each grouping of the fact; grain names the grouping.
-- Quotients are scaled before they are divided, so a tie at the rounding digit is exact.
-- uses: slot_fact
SELECT
    *,
    (round(10000 * no_show_appointments / nullif(total_appointments, 0)) / 1e4)
        ::DECIMAL(18, 4) AS no_show_rate,
    (round(10000 * cancelled_appointments / nullif(total_appointments, 0)) / 1e4)
        ::DECIMAL(18, 4) AS cancellation_rate,
    (round(10000 * late_cancelled_appointments / nullif(total_appointments, 0)) / 1e4)
        ::DECIMAL(18, 4) AS late_cancellation_rate,
    (round(10000 * booked_slots / nullif(available_slots, 0)) / 1e4)::DECIMAL(18, 4)
        AS utilization_rate,
    (round(10 * waited / nullif(total_appointments, 0)) / 10)::DECIMAL(18, 1) AS avg_wait_time_days,
    avg_wait_time_days AS avg_booking_lead_days
FROM (
    SELECT
        month_start, clinic_id, specialty_id, doctor_id,
        concat_ws(
            ' ', if(clinic_id IS NULL, NULL, 'clinic'), if(specialty_id IS NULL, NULL, 'specialty'),
            if(doctor_id IS NULL, NULL, 'doctor'), if(month_start IS NULL, NULL, 'month')
        ) AS grain,
        count(slot_id) AS total_slots,
        count(*) FILTER (is_available = 1) AS available_slots,
        count(patient_id) AS booked_slots,
        count(*) FILTER (is_unused) AS unused_slots,
        count(appointment_id) AS total_appointments,
        sum(is_attended)::BIGINT AS attended_appointments,
        sum(is_no_show)::BIGINT AS no_show_appointments,
        sum(is_cancelled)::BIGINT AS cancelled_appointments,
        sum(is_late_cancelled)::BIGINT AS late_cancelled_appointments,
        sum(wait_time_days) AS waited,
        sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
    FROM slot_fact
    GROUP BY GROUPING SETS (CUBE (month_start, clinic_id, specialty_id), (doctor_id, month_start))
)
