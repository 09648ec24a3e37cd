-- uses: business_calendar, doctor_roster
WITH rostered AS (
    SELECT doctor_id, day, true AS planned
    FROM doctors
    JOIN doctor_roster USING (doctor_id)
    JOIN business_calendar ON isodow(day) = weekday + 1
    WHERE day BETWEEN active_from AND ifnull(active_to, day)
),
offered AS (
    SELECT DISTINCT doctor_id, slot_date AS day, true AS held FROM slots WHERE is_available = 1
)
SELECT
    doctor_id,
    count(planned) AS rostered_days,
    count(*) FILTER (planned AND held) AS covered_days,
    count(held) FILTER (planned IS NULL) AS extra_days,
    (round(10000 * covered_days / nullif(rostered_days, 0)) / 1e4)::DECIMAL(18, 4) AS coverage_rate
FROM doctors LEFT JOIN (FROM rostered FULL JOIN offered USING (doctor_id, day)) USING (doctor_id)
GROUP BY doctor_id
