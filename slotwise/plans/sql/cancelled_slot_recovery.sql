-- uses: appointments_clean
SELECT
    lost.clinic_id, lost.specialty_id,
    count(DISTINCT lost.slot_id) AS cancelled_slots,
    count(DISTINCT later.slot_id) AS refilled_slots,
    (round(10000 * refilled_slots / cancelled_slots) / 1e4)::DECIMAL(18, 4) AS refill_rate,
    ifnull(sum(expected_fee) FILTER (is_attended), 0)::DECIMAL(18, 2) AS recovered_revenue
FROM (
    SELECT slot_id, clinic_id, specialty_id, min(booked_at) AS since
    FROM appointments_clean
    WHERE is_cancelled
    GROUP BY ALL
) AS lost
LEFT JOIN appointments_clean AS later
    ON later.slot_id = lost.slot_id AND is_cancelled = 0 AND booked_at > since
GROUP BY lost.clinic_id, lost.specialty_id
