-- uses: slot_fact
SELECT
    clinic_id, month_start, count(*) AS available_slots,
    count(*) FILTER (best = 1) AS attended_slots,
    count(*) FILTER (best = 2) AS no_show_slots,
    count(*) FILTER (best = 3) AS unknown_slots,
    count(*) FILTER (best > 3) AS cancelled_slots,
    count(*) FILTER (best IS NULL) AS unused_slots,
    count(*) FILTER (standing >= 2) AS overbooked_slots,
    (round(10000 * attended_slots / available_slots) / 1e4)::DECIMAL(18, 4) AS attended_rate
FROM (
    SELECT
        slot_id, clinic_id, month_start, sum(1 - is_cancelled) AS standing,
        min(list_position(
            ['attended', 'no_show', 'unknown', 'cancelled', 'late_cancelled'], appointment_status
        )) AS best
    FROM slot_fact
    WHERE is_available = 1
    GROUP BY ALL
)
GROUP BY clinic_id, month_start
