-- uses: slot_fact
SELECT is_available, is_booked, is_unused, count(DISTINCT slot_id) AS slots
FROM slot_fact
GROUP BY ALL
