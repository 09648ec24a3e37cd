-- uses: standardize_bookings, valid_slots
SELECT
    appointment_id, slot_id, patient_id, patient_type, age_group, city AS patient_city,
    doctor_id, doctor_name, clinic_id, clinic_name, clinic_city, specialty_id, specialty_name,
    booked_at, slot_start, slot_end, slot_date, slot_hour, weekday_name, time_block,
    appointment_status, cancellation_reason, payment_status, source_channel,
    fee AS expected_fee, days AS booking_lead_days, days AS wait_time_days,
    (outcome = 'no_show')::INT AS is_no_show,
    (outcome IN ('cancelled', 'late_cancelled'))::INT AS is_cancelled,
    (outcome = 'late_cancelled')::INT AS is_late_cancelled,
    (outcome = 'attended')::INT AS is_attended,
    (fee * (is_no_show + is_late_cancelled))::DECIMAL(8, 2) AS revenue_lost
FROM (
    SELECT
        *, appointment_status AS outcome, ifnull(expected_fee, standard_fee) AS fee,
        (slot_date - booked_at::DATE)::INT AS days
    FROM standardize_bookings JOIN valid_slots USING (slot_id) JOIN patients USING (patient_id)
)
