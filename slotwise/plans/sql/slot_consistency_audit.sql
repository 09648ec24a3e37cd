SELECT slot_id, issue, doctor_id
FROM (
    SELECT
        slot_id, slots.doctor_id,
        slot_date <> slot_start::DATE AS date_mismatch,
        slot_hour <> hour(slot_start) AS hour_mismatch,
        weekday_name <> dayname(slot_start) AS weekday_mismatch,
        slot_end <> slot_start + to_minutes(visit_duration_min) AS duration_mismatch,
        slots.clinic_id <> doctors.clinic_id AS other_clinic,
        slots.specialty_id <> doctors.specialty_id AS other_specialty,
        slot_date NOT BETWEEN active_from AND ifnull(active_to, slot_date) AS doctor_inactive,
        doctor_name IS NULL AS missing_doctor,
        specialty_name IS NULL AS missing_specialty
    FROM slots LEFT JOIN specialties USING (specialty_id) LEFT JOIN doctors USING (doctor_id)
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (slot_id, doctor_id))))
WHERE applies
