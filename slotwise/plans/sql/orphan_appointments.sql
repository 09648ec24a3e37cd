SELECT
    count_if(slot_id NOT IN (SELECT slot_id FROM slots))::BIGINT AS appointments_without_slot,
    count_if(patient_id NOT IN (SELECT patient_id FROM patients))::BIGINT
        AS appointments_without_patient
FROM appointments_raw
