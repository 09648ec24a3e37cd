-- uses: appointments_clean, rebooking_after_miss
WITH RECURSIVE steps AS (
    SELECT
        appointment_id, slot_id, patient_id, booked_at, slot_date AS first_date, 0 AS rebookings,
        appointment_id AS last_id, slot_id AS last_slot, booked_at AS last_booked,
        appointment_status AS last_status, slot_date AS last_date,
        revenue_lost::DECIMAL(18, 2) AS lost
    FROM appointments_clean
    WHERE is_no_show + is_cancelled = 1
    UNION ALL
    SELECT
        steps.appointment_id, steps.slot_id, steps.patient_id, steps.booked_at, first_date,
        rebookings + 1, later.appointment_id, later.slot_id, later.booked_at,
        later.appointment_status, later.slot_date, lost + later.revenue_lost
    FROM steps
    JOIN rebooking_after_miss AS link
        ON link.appointment_id = last_id AND link.slot_id = last_slot
        AND link.patient_id = steps.patient_id AND link.booked_at = last_booked
    JOIN appointments_clean AS later
        ON later.appointment_id = next_appointment_id AND later.slot_id = next_slot_id
        AND later.patient_id = steps.patient_id AND later.booked_at = next_booked_at
)
SELECT DISTINCT ON (appointment_id, slot_id, patient_id, booked_at)
    appointment_id, slot_id, patient_id, booked_at, rebookings,
    last_id AS final_appointment_id, last_slot AS final_slot_id, last_status AS final_status,
    (last_date - first_date)::INT AS total_delay_days, lost AS chain_revenue_lost
FROM steps
ORDER BY rebookings DESC
