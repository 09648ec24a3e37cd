"""Test capacity plans with no SQL equivalent against brute-force results and invariants."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import ceil

import pytest

from slotwise import read_tables
from slotwise.plans import capacity
from slotwise.plans.capacity_shift import run_capacity_shift_plan
from slotwise.plans.schedules import build_business_calendar
from slotwise.schema import SLOTS
from tests.networks import (
    make_edge_case_network,
    make_booking,
    slot,
    make_small_network,
)
from tests.support import (
    to_multiset,
    make_dataframe,
    run_reference_sql,
    collect_as_strings,
    write_tables,
)


@pytest.mark.parametrize("rows_per_task", [10_000, 40])
def test_waitlist_backfill_matches_brute_force(spark, awkward_dir, rows_per_task):
    clean_pdf = run_reference_sql("appointments_clean", awkward_dir).to_pandas()
    blocked_slot_ids = [
        row[0] for row in make_edge_case_network()["slots"] if not row[-1]
    ]
    active_pdf = clean_pdf[clean_pdf.is_cancelled == 0]
    freed_pdf = clean_pdf[
        ~clean_pdf.slot_id.isin([*active_pdf.slot_id, *blocked_slot_ids])
    ].drop_duplicates("slot_id")
    priority_columns = ["booked_at", "appointment_id", "slot_id", "patient_id"]
    queues = defaultdict(list)
    for row in active_pdf.sort_values(priority_columns).itertuples():
        queues[row.clinic_id, row.specialty_id].append(row)

    expected = []
    for freed_slot in freed_pdf.sort_values(
        ["slot_date", "slot_start", "slot_id"]
    ).itertuples():
        queue = queues[freed_slot.clinic_id, freed_slot.specialty_id]
        offer = (None,) * 5
        for row in queue:
            if row.booked_at.date() < freed_slot.slot_date < row.slot_date:
                key = (row.appointment_id, row.slot_id, row.patient_id, row.booked_at)
                offer = (*key, (row.slot_date - freed_slot.slot_date).days)
                queue.remove(row)
                break
        expected.append((freed_slot.slot_id, *offer))

    assert sum(row[1] is not None for row in expected) > 100
    offers_df = capacity.build_waitlist_backfill(
        read_tables(spark, awkward_dir), rows_per_task
    )
    assert to_multiset(offers_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("idle_bookings", "moves"),
    [
        # Network average wait is 13.3 days. Heart needs 101 more slots; one donor covers them all.
        ((8, 72), ["3 2 1 101"]),
        # Network average wait is 11.4 days. Heart needs 131 more slots; only 25 and 23 are spare.
        ((76, 77), ["3 2 1 25", "4 2 1 23"]),
    ],
)
def test_capacity_shift_plan_matches_expected_moves(
    spark, tmp_path, idle_bookings, moves
):
    network = make_small_network() | {"slots": [], "appointments_raw": []}
    network["doctors"] += [
        (n, "Dr. B", 2, 2, "part_time", "2022-01-01", None) for n in (3, 4)
    ]
    doctor_3_bookings, doctor_4_bookings = idle_bookings
    schedules = [
        (1, 1, 80, 30),
        (2, 2, 80, 5),
        (3, 2, doctor_3_bookings, 5),
        (4, 2, doctor_4_bookings, 5),
    ]
    for doctor, specialty, booking_count, wait_days in schedules:
        for n in range(120):
            slot_id = doctor * 1000 + n
            start = datetime(2025, 3, 3, 9) + timedelta(days=n)
            network["slots"].append(
                slot(slot_id, start, doctor=doctor, specialty=specialty)
            )
            if n < booking_count:
                network["appointments_raw"].append(
                    make_booking(n, slot_id, start - timedelta(wait_days))
                )
    plan_df = run_capacity_shift_plan(spark, write_tables(tmp_path, network))
    columns = ("doctor_id", "from_specialty_id", "to_specialty_id", "slots_to_move")
    assert sorted(collect_as_strings(plan_df, *columns)) == moves


def test_capacity_shift_plan_never_overloads_a_donor(spark, sample_dir):
    plan = run_capacity_shift_plan(spark, sample_dir).collect()
    assert len({move.to_specialty_id for move in plan}) > 1
    assert not {move.from_specialty_id for move in plan} & {
        move.to_specialty_id for move in plan
    }
    moved_by_donor = Counter()
    for move in plan:
        moved_by_donor[move[:3]] += move.slots_to_move
        assert move.avg_wait_time_days > move.target_wait_days
        assert move.available_slots - moved_by_donor[move[:3]] >= ceil(
            move.booked_slots / 0.8
        )


def test_capacity_shift_plan_only_targets_clinic_specialties_with_above_average_wait(
    spark, sample_dir
):
    plan = run_capacity_shift_plan(spark, sample_dir).collect()
    avg_waits = {
        (row["clinic_id"], row["specialty_id"]): row["avg_wait_time_days"]
        for row in run_reference_sql("fact_measures", sample_dir).to_pylist()
        if row["grain"] in ("", "clinic specialty")
    }
    assert plan and all(
        avg_waits[m.clinic_id, m.to_specialty_id] > avg_waits[None, None] for m in plan
    )


def test_business_calendar_has_leap_days_but_no_weekends(spark):
    def get_business_days(*starts):
        slots_df = make_dataframe(
            spark, SLOTS, [slot(n, start) for n, start in enumerate(starts)]
        )
        return [row.day for row in build_business_calendar(slots_df).collect()]

    assert get_business_days("2024-02-29", "2024-03-03") == [
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    assert get_business_days("2024-03-02", "2024-03-03") == []
