WITH RECURSIVE bookings AS (
    SELECT DISTINCT appointment_id, slot_id, patient_id, booked_at FROM appointments_raw
),
links AS (
    SELECT DISTINCT one.appointment_id AS here, other.appointment_id AS there
    FROM bookings AS one JOIN bookings AS other USING (slot_id, patient_id)
),
reach (appointment_id, reached) AS (
    FROM links UNION SELECT appointment_id, there FROM reach JOIN links ON here = reached
)
SELECT
    *,
    count(*) OVER linked AS cluster_bookings,
    count(DISTINCT slot_id) OVER linked AS cluster_slots
FROM bookings
NATURAL JOIN (SELECT appointment_id, min(reached) AS cluster_id FROM reach GROUP BY ALL)
WINDOW linked AS (PARTITION BY cluster_id)
QUALIFY cluster_bookings > 1
