-- The columns of the six tables, with their types and limits.
SELECT *
FROM (
    VALUES
        ('clinics', 'clinic_id', 1, 'bigint', true, NULL),
        ('clinics', 'clinic_name', 2, 'string', true, 100),
        ('clinics', 'city', 3, 'string', true, 60),
        ('clinics', 'region', 4, 'string', true, 60),
        ('clinics', 'opening_date', 5, 'date', true, NULL),
        ('specialties', 'specialty_id', 1, 'bigint', true, NULL),
        ('specialties', 'specialty_name', 2, 'string', true, 60),
        ('specialties', 'standard_fee', 3, 'decimal(8,2)', true, NULL),
        ('specialties', 'visit_duration_min', 4, 'int', true, NULL),
        ('doctors', 'doctor_id', 1, 'bigint', true, NULL),
        ('doctors', 'doctor_name', 2, 'string', true, 100),
        ('doctors', 'clinic_id', 3, 'bigint', true, NULL),
        ('doctors', 'specialty_id', 4, 'bigint', true, NULL),
        ('doctors', 'employment_type', 5, 'string', true, 30),
        ('doctors', 'active_from', 6, 'date', true, NULL),
        ('doctors', 'active_to', 7, 'date', false, NULL),
        ('patients', 'patient_id', 1, 'bigint', true, NULL),
        ('patients', 'patient_type', 2, 'string', true, 30),
        ('patients', 'registration_date', 3, 'date', true, NULL),
        ('patients', 'age_group', 4, 'string', true, 20),
        ('patients', 'city', 5, 'string', true, 60),
        ('slots', 'slot_id', 1, 'bigint', true, NULL),
        ('slots', 'doctor_id', 2, 'bigint', true, NULL),
        ('slots', 'clinic_id', 3, 'bigint', true, NULL),
        ('slots', 'specialty_id', 4, 'bigint', true, NULL),
        ('slots', 'slot_start', 5, 'timestamp_ntz', true, NULL),
        ('slots', 'slot_end', 6, 'timestamp_ntz', true, NULL),
        ('slots', 'slot_date', 7, 'date', true, NULL),
        ('slots', 'slot_hour', 8, 'tinyint', true, NULL),
        ('slots', 'weekday_name', 9, 'string', true, 10),
        ('slots', 'is_available', 10, 'tinyint', true, NULL),
        ('appointments_raw', 'appointment_id', 1, 'bigint', true, NULL),
        ('appointments_raw', 'slot_id', 2, 'bigint', true, NULL),
        ('appointments_raw', 'patient_id', 3, 'bigint', true, NULL),
        ('appointments_raw', 'booked_at', 4, 'timestamp_ntz', true, NULL),
        ('appointments_raw', 'appointment_status', 5, 'string', false, 40),
        ('appointments_raw', 'cancellation_reason', 6, 'string', false, 100),
        ('appointments_raw', 'payment_status', 7, 'string', false, 40),
        ('appointments_raw', 'expected_fee', 8, 'decimal(8,2)', false, NULL),
        ('appointments_raw', 'source_channel', 9, 'string', false, 40)
) AS declared (table_name, column_name, column_position, data_type, is_required, max_length)
