SELECT
    min(booked_at)::DATE AS first_booking_date, max(booked_at)::DATE AS last_booking_date,
    count(*) AS raw_appointment_rows
FROM appointments_raw
