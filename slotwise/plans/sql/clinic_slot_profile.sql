SELECT
    clinic_name,
    count(slot_date) AS total_slots,
    count(*) FILTER (is_available = 1) AS available_slots,
    count(booked_at) AS raw_booked_rows
FROM clinics JOIN slots USING (clinic_id) LEFT JOIN appointments_raw USING (slot_id)
GROUP BY ALL
