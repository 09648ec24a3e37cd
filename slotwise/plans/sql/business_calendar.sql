SELECT day::DATE AS day, dayname(day) AS weekday_name
FROM (
    SELECT unnest(generate_series(min(slot_date), max(slot_date), INTERVAL 1 DAY)) AS day FROM slots
)
WHERE isodow(day) <= 5
