-- uses: slot_fact
SELECT *
FROM (
    SELECT
        doctor_id, weekday_name, time_block,
        count(*) FILTER (is_available = 1) AS available_slots,
        count(patient_id) AS booked_slots,
        count(*) FILTER (is_unused) AS unused_slots,
        (round(10000 * booked_slots / nullif(available_slots, 0)) / 1e4)::DECIMAL(18, 4)
            AS utilization_rate
    FROM slot_fact
    GROUP BY 1, 2, 3
)
NATURAL JOIN (
    SELECT
        doctor_id,
        (round(10000 * count(patient_id) / nullif(count_if(is_available = 1), 0)) / 1e4)
            ::DECIMAL(18, 4) AS doctor_utilization_rate
    FROM slot_fact
    GROUP BY 1
)
WHERE available_slots >= 20 AND utilization_rate < least(doctor_utilization_rate, 0.65)
