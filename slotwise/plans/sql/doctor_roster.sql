SELECT doctor_id, ((doctor_id % 5 + 5 + unnest(steps)) % 5)::INT AS weekday
FROM doctors
JOIN (VALUES ('full_time', [0, 2, 4]), ('part_time', [0, 2]), ('contract', [0, 2]))
    AS rosters (employment_type, steps) USING (employment_type)
