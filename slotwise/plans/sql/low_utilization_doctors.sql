-- uses: schedule_measures
SELECT
    * EXCLUDE (average_fee),
    (
        SELECT count(DISTINCT other.utilization_rate)::INT
        FROM schedule_measures AS other
        WHERE other.utilization_rate <= own.utilization_rate
    ) AS low_utilization_rank
FROM schedule_measures AS own
ORDER BY utilization_rate, -available_slots, doctor_id, clinic_name, specialty_name
LIMIT 12
