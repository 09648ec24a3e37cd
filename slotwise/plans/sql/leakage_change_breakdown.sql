-- uses: appointments_clean
WITH months AS (
    SELECT
        specialty_id, date_trunc('month', slot_date)::DATE AS month_start, count(*) AS appointments,
        count(*) FILTER (is_no_show OR is_late_cancelled) AS lost_appointments,
        sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
    FROM appointments_clean
    GROUP BY ALL
)
SELECT
    * EXCLUDE (before, by_volume, by_misses),
    revenue_leakage - before AS leakage_change,
    by_volume - before AS volume_effect,
    ifnull(by_misses, revenue_leakage) - by_volume AS miss_rate_effect,
    ifnull(revenue_leakage - by_misses, 0) AS fee_effect
FROM (
    SELECT
        own.*, earlier.revenue_leakage AS before,
        (round(100 * before * own.appointments / earlier.appointments) / 100)::DECIMAL(18, 2)
            AS by_volume,
        (round(100 * before * own.lost_appointments / nullif(earlier.lost_appointments, 0)) / 100)
            ::DECIMAL(18, 2) AS by_misses
    FROM months AS own
    ASOF JOIN months AS earlier
        ON own.specialty_id = earlier.specialty_id AND own.month_start > earlier.month_start
)
