-- uses: slot_fact
SELECT
    * EXCLUDE (fees, slots),
    (round(10000 * booked_slots / nullif(available_slots, 0)) / 1e4)::DECIMAL(18, 4)
        AS utilization_rate
FROM (
    SELECT
        doctor_id, any_value(doctor_name) AS doctor_name, clinic_name, specialty_name,
        sum(standard_fee) AS fees, count(*) AS slots,
        (round(100 * fees / slots) / 100)::DECIMAL(18, 2) AS average_fee,
        count(*) FILTER (is_available = 1) AS available_slots,
        count(patient_id) AS booked_slots,
        count(*) FILTER (is_unused) AS unused_slots
    FROM slot_fact
    GROUP BY doctor_id, clinic_name, specialty_name
)
WHERE available_slots >= 120
