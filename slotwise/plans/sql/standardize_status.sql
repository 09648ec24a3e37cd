SELECT raw_status, coalesce(outcome, 'unknown') AS appointment_status, feed_rows
FROM (SELECT appointment_status raw_status, count(*) feed_rows FROM appointments_raw GROUP BY 1)
LEFT JOIN (
    -- Each canonical outcome with its tokens.
    VALUES
        ('attended', ['attended', 'completed', 'complete', 'checked_in']),
        ('no_show', ['no_show', 'noshow']),
        ('cancelled', ['cancelled', 'canceled', 'cancel']),
        ('late_cancelled', ['late_cancelled', 'late_canceled', 'late_cancel'])
) AS vocabulary (outcome, tokens)
    ON list_contains(tokens, translate(lower(trim(raw_status, ' ')), ' -', '__'))
