-- uses: valid_slots, slot_fact
SELECT
    doctor_id, slot_date, arg_min(slot_id, (slot_start, slot_id)) AS first_slot_id,
    min(slot_start) AS run_start, max(slot_end) AS run_end, count(*) AS idle_slots,
    sum(standard_fee)::DECIMAL(18, 2) AS idle_value
FROM (
    SELECT
        *,
        sum(1 - is_unused) OVER (PARTITION BY doctor_id, slot_date ORDER BY slot_start, slot_id) run
    FROM valid_slots JOIN (SELECT DISTINCT slot_id, is_unused FROM slot_fact) USING (slot_id)
)
WHERE is_unused
GROUP BY doctor_id, slot_date, run
HAVING count(*) >= 2
