-- uses: dedup_appointments
SELECT
    merged.*,
    CASE
        WHEN stored.slot_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT DISTINCT ON (appointment_id, slot_id, patient_id, booked_at) *
    FROM (FROM appointments_raw UNION ALL FROM appointments_delta)
    ORDER BY
        expected_fee IS NULL, coalesce(trim(payment_status, ' '), '') = '',
        appointment_status, cancellation_reason, payment_status, expected_fee, source_channel
) AS merged
LEFT JOIN dedup_appointments AS stored USING (appointment_id, slot_id, patient_id, booked_at)
