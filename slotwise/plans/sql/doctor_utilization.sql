-- uses: schedule_measures
SELECT * EXCLUDE (unused_slots) FROM schedule_measures
