-- uses: standardize_bookings, valid_slots
SELECT
    booking_month, raw_rows, raw_rows - count(*) AS surplus_rows,
    count(*) FILTER (NOT has_slot) AS without_slot,
    count(*) FILTER (has_slot AND NOT has_patient) AS without_patient,
    count(*) FILTER (has_slot AND has_patient AND NOT is_clean) AS without_dimension,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (is_clean AND expected_fee IS NULL) AS imputed_fees,
    count(*) FILTER (is_clean AND appointment_status = 'unknown') AS unknown_statuses,
    count(*) FILTER (is_clean AND source_channel = 'unknown') AS unknown_channels
FROM (
    SELECT
        *, date_trunc('month', booked_at)::DATE AS booking_month,
        slot_id IN (SELECT slot_id FROM slots) AS has_slot,
        patient_id IN (SELECT patient_id FROM patients) AS has_patient,
        slot_id IN (SELECT slot_id FROM valid_slots)
            AND patient_id IN (SELECT patient_id FROM patients) AS is_clean
    FROM standardize_bookings
)
JOIN (
    SELECT date_trunc('month', booked_at)::DATE AS booking_month, count(*) AS raw_rows
    FROM appointments_raw
    GROUP BY 1
) USING (booking_month)
GROUP BY booking_month, raw_rows
