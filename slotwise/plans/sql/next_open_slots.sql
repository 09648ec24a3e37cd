-- uses: valid_slots, appointments_clean
WITH offered AS (
    SELECT doctor_id, slot_id, slot_date, slot_start, first_booked
    FROM valid_slots
    LEFT JOIN (SELECT slot_id, min(booked_at) AS first_booked FROM appointments_clean GROUP BY ALL)
        USING (slot_id)
    WHERE is_available = 1
), days AS (
    SELECT
        doctor_id,
        unnest(generate_series(min(slot_date), max(slot_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM offered
    GROUP BY doctor_id
), queues AS (
    SELECT
        days.*, slot_id, (slot_date - as_of_date)::INT AS wait,
        row_number() OVER (
            PARTITION BY days.doctor_id, as_of_date ORDER BY slot_date, slot_start, slot_id
        ) AS place
    FROM days
    LEFT JOIN offered
        ON offered.doctor_id = days.doctor_id
        AND slot_date >= as_of_date
        AND ifnull(first_booked, 'infinity') >= as_of_date
)
SELECT
    doctor_id, as_of_date, count(slot_id) AS open_slots,
    min(slot_id) FILTER (place = 1) AS first_slot_id, min(wait) FILTER (place = 1) AS days_to_first,
    min(slot_id) FILTER (place = 3) AS third_slot_id, min(wait) FILTER (place = 3) AS days_to_third
FROM queues
GROUP BY ALL
