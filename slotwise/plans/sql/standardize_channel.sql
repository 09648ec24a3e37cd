SELECT raw_channel, coalesce(channel, 'unknown') AS source_channel, feed_rows
FROM (SELECT source_channel AS raw_channel, count(*) AS feed_rows FROM appointments_raw GROUP BY 1)
LEFT JOIN (
    -- Each canonical channel with its tokens.
    VALUES
        ('web', ['web', 'online']),
        ('mobile_app', ['mobile_app', 'mobile', 'app']),
        ('phone', ['phone', 'phone_call', 'call_center']),
        ('referral', ['referral', 'doctor_referral']),
        ('walk_in', ['walk_in', 'walk-in', 'front_desk'])
) AS vocabulary (channel, tokens)
    ON list_contains(tokens, translate(lower(trim(raw_channel, ' ')), ' ', '_'))
