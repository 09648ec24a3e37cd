-- uses: appointments_clean
SELECT
    month_start, source_channel,
    count(*) AS appointments,
    count(DISTINCT patient_id) AS distinct_patients,
    (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY month_start)) / 1e4)::DECIMAL(18, 4)
        AS channel_share,
    (round(10000 * sum(is_no_show) / count(*)) / 1e4)::DECIMAL(18, 4) AS no_show_rate,
    (round(10000 * sum(is_cancelled) / count(*)) / 1e4)::DECIMAL(18, 4) AS cancellation_rate,
    sum(revenue_lost)::DECIMAL(18, 2) AS revenue_leakage
FROM (SELECT *, date_trunc('month', slot_date)::DATE AS month_start FROM appointments_clean)
GROUP BY month_start, source_channel
