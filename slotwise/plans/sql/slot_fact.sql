-- uses: valid_slots, appointments_clean
SELECT
    *,
    (appointment_id IS NOT NULL)::INT AS is_booked,
    (is_available = 1)::INT * (1 - is_booked) AS is_unused
FROM (
    SELECT
        slot_id, slot_date, month_start, slot_hour, weekday_name, time_block, is_available,
        clinic_id, clinic_name, clinic_city, specialty_id, specialty_name, standard_fee,
        doctor_id, doctor_name, employment_type
    FROM valid_slots
)
LEFT JOIN (
    SELECT
        slot_id, appointment_id, patient_id, patient_type, appointment_status, expected_fee,
        booking_lead_days, wait_time_days,
        is_no_show, is_cancelled, is_late_cancelled, is_attended, revenue_lost
    FROM appointments_clean
) USING (slot_id)
