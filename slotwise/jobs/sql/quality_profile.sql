-- uses: table_row_counts, slot_date_range, booking_date_range, missing_values, orphan_appointments
-- uses: status_distribution, channel_distribution, duplicate_candidates, clinic_slot_profile
SELECT table_name || '_rows' AS metric, row_count AS count_value, NULL::DATE AS date_value
FROM table_row_counts
UNION ALL
SELECT metric, ifnull(value, 0), NULL
FROM (
    SELECT
        *,
        (SELECT count(*) FROM status_distribution) AS status_groups,
        (SELECT count(*) FROM channel_distribution) AS channel_groups,
        (SELECT count(*) FROM duplicate_candidates) AS duplicate_keys,
        (SELECT count(*) FROM clinic_slot_profile) AS clinic_names,
        (SELECT sum(duplicate_rows - 1)::BIGINT FROM duplicate_candidates) AS surplus_rows
    FROM missing_values POSITIONAL JOIN orphan_appointments
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT metric, NULL, value
FROM (FROM slot_date_range POSITIONAL JOIN booking_date_range)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_date$')))
