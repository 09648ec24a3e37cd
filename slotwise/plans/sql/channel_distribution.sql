SELECT min(typed) AS source_channel, count(*) AS "rows"
FROM (SELECT source_channel AS typed FROM appointments_raw)
GROUP BY strip_accents(lower(typed))
