"""Test that sketch-based approximate counts stay within their documented error bounds."""

from collections import defaultdict

from slotwise.plans import estimates
from tests.support import run_reference_sql


def test_approx_distinct_patients_within_tolerance_at_every_subtotal(spark, sample_dir):
    patients_by_group = defaultdict(list)
    for row in run_reference_sql("appointments_clean", sample_dir).to_pylist():
        for clinic in (row["clinic_id"], None):
            for month in (row["slot_date"].replace(day=1), None):
                patients_by_group[clinic, month].append(row["patient_id"])
    result = estimates.run_approx_distinct_patients(spark, sample_dir).collect()
    assert len(result) == len(patients_by_group)
    for clinic, month, appointment_count, approx_count in result:
        exact_count = len(set(patients_by_group[clinic, month]))
        assert appointment_count == len(patients_by_group[clinic, month])
        assert abs(approx_count - exact_count) <= max(3, 0.03 * exact_count)


def test_approx_frequent_bookers_when_cardinality_exceeds_sketch_capacity(spark):
    patient_id_expr = """CASE
        WHEN id % 3 = 0 THEN -1
        WHEN id % 600 IN (1, 2, 4) THEN -2
        WHEN id % 3000 IN (5, 7, 8, 10, 11, 13, 14, 16, 17, 19, 20) THEN -3
        ELSE id
    END AS patient_id"""
    feed_df = spark.range(900_000).selectExpr(
        patient_id_expr, "TIMESTAMP_NTZ '2025-01-31 23:59:59' booked_at"
    )
    bookers = {
        row.patient_id: row
        for row in estimates.approx_frequent_bookers(feed_df).collect()
    }
    assert set(bookers) == {-1, -2}
    for patient_id, exact_count in ((-1, 300_000), (-2, 4_500)):
        assert bookers[patient_id].month_rows == 900_000
        assert abs(bookers[patient_id].approx_rows - exact_count) <= 450


def test_estimates_are_empty_for_empty_input(spark, empty_dir):
    assert estimates.run_approx_distinct_patients(spark, empty_dir).collect() == []
    assert estimates.run_approx_frequent_bookers(spark, empty_dir).collect() == []
