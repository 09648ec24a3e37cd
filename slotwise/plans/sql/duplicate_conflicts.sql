-- uses: standardize_bookings
SELECT conflicts.*, appointment_status AS kept_status, expected_fee AS kept_fee
FROM (
    SELECT
        appointment_id, slot_id, patient_id, booked_at, count(*) AS copies,
        array_to_string(list_sort(list(DISTINCT status.appointment_status)), ',') AS statuses,
        min(expected_fee) AS min_fee, max(expected_fee) AS max_fee
    FROM appointments_raw AS feed
    JOIN standardize_status AS status ON raw_status IS NOT DISTINCT FROM feed.appointment_status
    GROUP BY ALL
    HAVING count(DISTINCT status.appointment_status) > 1 OR count(DISTINCT expected_fee) > 1
) AS conflicts
NATURAL JOIN standardize_bookings
