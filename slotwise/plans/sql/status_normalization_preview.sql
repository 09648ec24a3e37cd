-- uses: status_distribution
SELECT
    appointment_status,
    translate(lower(trim(appointment_status, ' ')), ' -', '__') AS normalized_candidate,
    "rows"
FROM status_distribution
