SELECT DISTINCT
    appointment_id, slot_id, patient_id, booked_at, count(*) OVER booking AS duplicate_rows
FROM appointments_raw
WINDOW booking AS (PARTITION BY appointment_id, slot_id, patient_id, booked_at)
QUALIFY duplicate_rows > 1
