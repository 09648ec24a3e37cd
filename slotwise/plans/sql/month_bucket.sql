SELECT slot_date, date_trunc('month', slot_date)::DATE AS month_start, count(*) AS slots
FROM slots
GROUP BY slot_date
