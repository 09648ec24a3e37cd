-- uses: slot_fact
SELECT
    days.*,
    count(*) FILTER (is_available = 1) AS available_slots,
    count(patient_id) AS booked_slots,
    sum(is_no_show)::BIGINT AS no_show_appointments,
    (round(10000 * no_show_appointments / nullif(booked_slots, 0)) / 1e4)::DECIMAL(18, 4)
        AS no_show_rate,
    (round(10000 * booked_slots / nullif(available_slots, 0)) / 1e4)::DECIMAL(18, 4)
        AS utilization_rate,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
FROM (SELECT DISTINCT clinic_id, slot_date FROM slot_fact) AS days
JOIN slot_fact AS fact
    ON fact.clinic_id = days.clinic_id
    AND fact.slot_date BETWEEN days.slot_date - 27 AND days.slot_date
GROUP BY days.clinic_id, days.slot_date
