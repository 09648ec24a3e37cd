SELECT
    one.doctor_id, one.slot_id, other.slot_id AS other_slot_id,
    greatest(one.slot_start, other.slot_start) AS overlap_start,
    least(one.slot_end, other.slot_end) AS overlap_end
FROM slots AS one
JOIN slots AS other ON one.doctor_id = other.doctor_id AND one.slot_id < other.slot_id
WHERE overlap_start < overlap_end
