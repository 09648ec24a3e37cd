"""Test query results on the small network against hand-calculated expected values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotwise.cli import discover_queries
from slotwise.plans.diagnosis import find_underused_time_blocks
from slotwise.plans.fact import read_slot_fact
from tests.networks import make_booking, make_delivery_lines, slot, make_small_network
from tests.support import collect_as_strings, write_tables

# Each key is a query name, optionally followed by a colon and a predicate to filter a large result.
SMALL_NETWORK_EXPECTED = {
    "table_row_counts": """
        clinics 2
        specialties 2
        doctors 2
        patients 2
        slots 9
        appointments_raw 10""",
    "slot_date_range": "2025-01-06 2025-07-07 9",
    "booking_date_range": "2024-12-07 2025-04-13 10",
    "status_normalization_preview": """
        NO-SHOW no_show 2
        Completed completed 2
        Late Cancelled late_cancelled 1
        rescheduled rescheduled 1
        cancelled  cancelled 1
        noshow noshow 1
        checked-in checked_in 1
        late_cancel late_cancel 1""",
    "clinic_performance": """
        1 North Alpha 6 5 5 0 5 1 2 2 1 0.4000 1.0000 14.0 14.0 415.00
        2 South Beta 4 3 3 1 3 1 0 1 1 0.0000 1.0000 -0.3 -0.3 100.00""",
    "monthly_trend": """
        2025-01-01 4 0.2500 310.00 None None None None
        2025-02-01 2 0.5000 155.00 0.2500 0.2500 310.00 -0.5000
        2025-04-01 1 0.0000 0.00 0.5000 -0.5000 155.00 -1.0000
        2025-05-01 1 0.0000 50.00 0.0000 0.0000 0.00 None
        2025-06-01 0 None None 0.0000 None 50.00 None
        2025-07-01 0 None None None None None None""",
    "doctor_roster": "1 1 \n 1 3 \n 1 0 \n 2 2 \n 2 4",
    "kpi_cube: month_start IS NULL AND specialty_id IS NULL": """
        None None None 8 8 1 2 0.2500 0.3750 1.0000 8.6 515.00
        None 1 None 5 5 0 2 0.4000 0.4000 1.0000 14.0 415.00
        None 2 None 3 3 1 0 0.0000 0.3333 1.0000 -0.3 100.00""",
    "rolling_clinic_kpis": """
        1 2025-01-06 2 2 1 0.5000 1.0000 210.00
        1 2025-02-03 2 2 1 0.5000 1.0000 155.00
        1 2025-05-05 1 1 0 0.0000 1.0000 50.00
        1 2025-07-07 0 0 None None None None
        2 2025-01-10 1 2 0 0.0000 2.0000 100.00
        2 2025-04-04 1 1 0 0.0000 1.0000 0.00
        2 2025-06-06 1 0 None None 0.0000 None""",
    "doctor_monthly_trend": """
        1 2025-01-01 2 2 1.0000 0.5000 210.00 None None None
        1 2025-02-01 2 2 1.0000 0.5000 155.00 2025-01-01 0.0000 -0.2619
        1 2025-05-01 1 1 1.0000 0.0000 50.00 2025-02-01 0.0000 -0.6774
        1 2025-07-01 0 0 None None None 2025-05-01 None None
        2 2025-01-01 1 2 2.0000 0.0000 100.00 None None None
        2 2025-04-01 1 1 1.0000 0.0000 0.00 2025-01-01 -1.0000 -1.0000
        2 2025-06-01 1 0 0.0000 None None 2025-04-01 -1.0000 None""",
    "channel_performance": """
        2025-01-01 web 1 1 0.2500 1.0000 0.0000 210.00
        2025-01-01 mobile_app 1 1 0.2500 0.0000 0.0000 0.00
        2025-01-01 walk_in 1 1 0.2500 0.0000 1.0000 100.00
        2025-01-01 unknown 1 1 0.2500 0.0000 0.0000 0.00
        2025-02-01 phone 1 1 0.5000 0.0000 1.0000 0.00
        2025-02-01 referral 1 1 0.5000 1.0000 0.0000 155.00
        2025-04-01 walk_in 1 1 1.0000 0.0000 0.0000 0.00
        2025-05-01 unknown 1 1 1.0000 0.0000 1.0000 50.00""",
    "lost_booking_breakdown": """
        no_show not_applicable unknown 1 210.00 210.00 0 0.00
        no_show not_applicable unpaid 1 155.00 155.00 0 0.00
        late_cancelled not_applicable kept 1 100.00 100.00 1 100.00
        late_cancelled not_applicable unknown 1 50.00 50.00 0 0.00
        cancelled Ill repaid 1 200.00 0.00 0 0.00""",
    "no_show_by_patient_type_and_lead": """
        returning False 4 1 0.2500 310.00
        first_time True 2 0 0.0000 50.00
        first_time False 2 1 0.5000 155.00""",
    "approx_wait_percentiles": """
        1 1 5 10 30 30
        1 None 5 10 30 30
        2 2 3 0 1 1
        2 None 3 0 1 1""",
    "roster_coverage": "1 79 3 0 0.0380 \n 2 52 3 0 0.0577",
    "effective_utilization": """
        1 2025-01-01 2 1 1 0 0 0 0 0.5000
        1 2025-02-01 1 0 1 0 0 0 0 0.0000
        1 2025-05-01 1 0 0 0 1 0 0 0.0000
        2 2025-01-01 1 0 0 0 1 0 0 0.0000
        2 2025-04-01 1 1 0 0 0 0 0 1.0000
        2 2025-06-01 1 0 0 0 0 1 0 0.0000""",
    "cancelled_slot_recovery": "1 1 2 1 0.5000 0.00 \n 2 2 1 0 0.0000 0.00",
    "daily_waiting_backlog: month(backlog_date) = 1 AND day(backlog_date) IN (5, 6, 9, 31)": """
        1 2025-01-05 2 400.00 16.5
        2 2025-01-09 1 100.00 0.0
        1 2025-01-31 2 355.00 3.5""",
    "patient_attendance_history": """
        101 1 1 2025-01-01 18:45:00 0 0 0 None
        102 2 2 2024-12-07 08:00:00 0 0 0 None
        103 3 1 2025-01-09 23:59:00 1 1 0 None
        104 4 2 2025-01-12 09:00:00 1 0 0 4
        105 5 1 2025-01-24 10:00:00 2 1 1 None
        106 5 2 2025-01-31 10:00:00 2 0 0 25
        107 6 1 2025-04-04 08:00:00 3 1 2 None
        108 7 2 2025-04-13 08:00:00 3 1 0 97""",
    "adjusted_no_show_rates": "1 5 2 2.0 1.0 \n 2 3 0 0.0 None",
}

FAULTY_NETWORK_EXPECTED = {
    "orphan_appointments": "1 2",
    "feed_reconciliation": """
        2024-12-01 2 1 0 0 0 1 0 0 0
        2025-01-01 6 1 0 0 0 5 1 1 1
        2025-04-01 2 0 0 0 0 2 0 0 1
        2025-11-01 4 1 1 1 0 1 0 0 0""",
    "duplicate_conflicts": """
        109 23 2 2025-11-01 00:00:00 2 attended,no_show 100.00 120.00 attended 100.00""",
    "slot_consistency_audit": "23 duration_mismatch 1 \n 23 other_clinic 1",
    "idle_slot_runs": "1 2025-12-02 20 2025-12-02 09:00:00 2025-12-02 11:45:00 3 600.00",
    "confirmation_worklist": "109 23 2 2025-11-01 00:00:00 2 1 2025-12-02 100.00 False True True",
    "patient_cohort_retention": """
        2025-01-01 first_time 0 1 1 1.0000
        2025-01-01 first_time 11 1 1 1.0000
        2025-04-01 returning 0 1 1 1.0000""",
    "next_open_slots: as_of_date BETWEEN '2025-01-24' AND '2025-01-25'": """
        1 2025-01-24 6 5 10 20 312
        1 2025-01-25 5 7 100 21 311
        2 2025-01-24 2 6 70 None None
        2 2025-01-25 2 6 69 None None""",
    "check_not_null: violations > 0": "clinics city 2",
    "check_unique_keys: violations > 0": "clinics primary_key 1 \n specialties uk_specialty_name 1",
    "check_foreign_keys: violations > 0": "doctors fk_doctors_clinic 1",
    "check_column_domains: violations > 0": "clinics opening_date 2 \n specialties standard_fee 1",
}


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    """Write the small network with an unbooked morning and injected data quality issues."""
    network = make_small_network()
    invalid_delivery = make_small_network()
    network["slots"] += [
        slot(11 + hour, f"2025-12-02 {hour:02}:00", 45) for hour in (9, 10, 11)
    ]
    network["slots"].append(slot(23, "2025-12-02 12:00", clinic=2))
    network["appointments_raw"] += [
        make_booking(109, 23, "2025-11-01", patient=2),
        make_booking(109, 23, "2025-11-01", "no show", patient=2, fee="120.00"),
        make_booking(110, 99, "2025-11-01", patient=9),
        make_booking(111, 1, "2025-11-01", patient=9),
    ]
    invalid_delivery["clinics"] += ['01,East,"",R1,2020-02-30'] * 2
    invalid_delivery["specialties"].append("3,HÉART,1000000.00,30")
    invalid_delivery["doctors"].append("3,Dr. C,7,3,contract,2022-01-01,")
    network["csv_lines"] = make_delivery_lines(
        {1: invalid_delivery, 2: make_small_network()}
    )
    return write_tables(tmp_path_factory.mktemp("faulty"), network)


@pytest.fixture(scope="module")
def results(spark, small_dir, faulty_dir):
    """Return a future of each case's rows. The many small Spark jobs run concurrently for speed."""
    queries = discover_queries()

    def run_case(case):
        name, _, predicate = case.partition(":")
        result_df = queries[name](
            spark, small_dir if case in SMALL_NETWORK_EXPECTED else faulty_dir
        )
        return collect_as_strings(result_df.filter(predicate or "true"))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            case: pool.submit(run_case, case)
            for case in SMALL_NETWORK_EXPECTED | FAULTY_NETWORK_EXPECTED
        }


@pytest.mark.parametrize("case", SMALL_NETWORK_EXPECTED | FAULTY_NETWORK_EXPECTED)
def test_query_returns_expected_rows(results, case):
    expected = map(
        str.strip,
        (SMALL_NETWORK_EXPECTED | FAULTY_NETWORK_EXPECTED)[case].strip().splitlines(),
    )
    assert sorted(results[case].result()) == sorted(expected)


def test_finds_underused_time_blocks(spark, faulty_dir):
    blocks_df = find_underused_time_blocks(
        read_slot_fact(spark, faulty_dir), min_available=3
    )
    assert collect_as_strings(blocks_df) == ["1 Tuesday morning 3 0 3 0.0000 0.6667"]
