SELECT min(typed) AS appointment_status, count(*) AS "rows"
FROM (SELECT appointment_status AS typed FROM appointments_raw)
GROUP BY strip_accents(lower(typed))
