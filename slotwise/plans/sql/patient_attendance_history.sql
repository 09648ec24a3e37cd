-- uses: appointments_clean
WITH bookings AS (SELECT *, least(booked_at::DATE, slot_date) AS cutoff FROM appointments_clean),
records AS (
    SELECT
        asked.patient_id, cutoff,
        count(slot_date) AS prior_appointments,
        count(*) FILTER (is_no_show) AS prior_no_shows,
        count(*) FILTER (is_cancelled) AS prior_cancellations,
        min(cutoff - slot_date) FILTER (is_attended)::INT AS days_since_attended
    FROM (SELECT DISTINCT patient_id, cutoff FROM bookings) AS asked
    LEFT JOIN appointments_clean AS past
        ON past.patient_id = asked.patient_id AND slot_date < cutoff
    GROUP BY ALL
)
SELECT
    appointment_id, slot_id, patient_id, booked_at,
    prior_appointments, prior_no_shows, prior_cancellations, days_since_attended
FROM bookings JOIN records USING (patient_id, cutoff)
