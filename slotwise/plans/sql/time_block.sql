SELECT
    slot_hour,
    if(slot_hour > 16, 'evening', if(slot_hour > 11, 'afternoon', 'morning')) AS time_block,
    count(*) AS slots
FROM slots
GROUP BY slot_hour
