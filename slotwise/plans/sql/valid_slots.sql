SELECT
    slots.*, doctor_name, employment_type, clinic_name, city AS clinic_city,
    specialty_name, standard_fee,
    date_trunc('month', slot_date)::DATE AS month_start,
    if(slot_hour > 16, 'evening', if(slot_hour > 11, 'afternoon', 'morning')) AS time_block
FROM slots
JOIN specialties USING (specialty_id)
JOIN clinics USING (clinic_id)
JOIN doctors USING (doctor_id)
