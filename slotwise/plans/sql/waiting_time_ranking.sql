-- uses: specialty_performance
SELECT
    specialty_name, total_appointments, avg_wait_time_days, avg_booking_lead_days,
    (
        SELECT 1 + count(other.avg_wait_time_days)::INT
        FROM specialty_performance AS other
        WHERE other.avg_wait_time_days > own.avg_wait_time_days OR own.avg_wait_time_days IS NULL
    ) AS waiting_time_rank
FROM specialty_performance AS own
