-- uses: appointments_clean
SELECT DISTINCT ON (miss.appointment_id, miss.slot_id, miss.patient_id, miss.booked_at)
    miss.appointment_id, miss.slot_id, miss.patient_id, miss.booked_at, miss.appointment_status,
    later.appointment_id AS next_appointment_id, later.slot_id AS next_slot_id,
    later.booked_at AS next_booked_at, later.appointment_status AS next_status,
    (later.slot_date - miss.slot_date)::INT AS delay_days
FROM (
    SELECT *, greatest(slot_start, booked_at) AS missed_at
    FROM appointments_clean
    WHERE is_no_show + is_cancelled = 1
) AS miss
LEFT JOIN appointments_clean AS later
    ON later.patient_id = miss.patient_id AND later.specialty_id = miss.specialty_id
    AND later.booked_at > missed_at AND later.booked_at <= missed_at + INTERVAL 720 HOURS
ORDER BY later.booked_at, later.appointment_id, later.slot_id
