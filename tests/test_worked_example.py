"""Tests against hand-calculated results for the small network, plus threshold boundary cases."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, rand

from slotwise import read_tables
from slotwise.plans import actions, diagnosis, kpis, profiling, reports
from slotwise.plans.cleaning import appointments_clean, dedup_appointments
from slotwise.plans.fact import slot_fact
from slotwise.sources.scratch import stage
from tests.support import to_multiset, collect_as_strings


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_tables(spark, small_dir)


@pytest.fixture(scope="module")
def clean(tables):
    return stage(appointments_clean(tables))


@pytest.fixture(scope="module")
def fact(tables):
    return stage(slot_fact(tables))


def repeated(df, num_copies):
    """Return ``num_copies`` copies of booking 101 (a no-show), numbered from 1 in column ``n``."""
    row_number = expr(f"explode(sequence(1, {num_copies}))")
    return df.filter("appointment_id = 101").withColumn("n", row_number)


def test_clean_layer(clean):
    columns = "appointment_status cancellation_reason payment_status source_channel expected_fee"
    derived_columns = ("time_block", "booking_lead_days", "revenue_lost")
    assert collect_as_strings(
        clean.orderBy("appointment_id"), *columns.split(), *derived_columns
    ) == [
        "no_show not_applicable unknown web 210.00 morning 5 210.00",
        "attended not_applicable paid mobile_app 190.00 afternoon 30 0.00",
        "late_cancelled not_applicable kept walk_in 100.00 afternoon 1 100.00",
        "unknown not_applicable unknown unknown 90.00 evening -2 0.00",
        "cancelled Ill repaid phone 200.00 morning 10 0.00",
        "no_show not_applicable unpaid referral 155.00 morning 3 155.00",
        "attended not_applicable paid walk_in 100.00 morning 0 0.00",
        "late_cancelled not_applicable unknown unknown 50.00 morning 22 50.00",
    ]


def test_monthly_kpis_count_rebooked_slot_twice_and_skip_missing_months(fact):
    count_columns = (
        "total_slots available_slots booked_slots unused_slots no_show_appointments"
    )
    metric_columns = "no_show_rate utilization_rate avg_wait_time_days revenue_leakage"
    monthly_df = kpis.monthly_kpis(fact).orderBy("month_start")
    assert collect_as_strings(
        monthly_df,
        *count_columns.split(),
        *metric_columns.split(),
        "revenue_leakage_mom_change",
    ) == [
        "4 3 4 0 1 0.2500 1.3333 8.5 310.00 None",
        "2 2 2 0 1 0.5000 1.0000 6.5 155.00 -0.5000",
        "1 1 1 0 0 0.0000 1.0000 0.0 0.00 -1.0000",
        "1 1 1 0 0 0.0000 1.0000 22.0 50.00 None",
        "1 1 0 1 None None 0.0000 None None None",
        "1 0 0 0 None None None None None None",
    ]


def test_reports(clean, fact):
    assert collect_as_strings(kpis.kpi_overview(fact)) == [
        "8 2 0.2500 0.3750 1.0000 8.6 8.6 515.00"
    ]
    leakage_df = reports.leakage_ranking(clean)
    assert collect_as_strings(leakage_df) == [
        "Heart North 5 415.00 1",
        "Skin South 3 100.00 2",
    ]
    wait_times_df = reports.waiting_time_ranking(kpis.specialty_performance(fact))
    assert collect_as_strings(wait_times_df) == [
        "Heart 5 14.0 14.0 1",
        "Skin 3 -0.3 -0.3 2",
    ]
    assert collect_as_strings(
        actions.action_shortlist(fact, top=3), "priority_rank", "business_issue"
    ) == [
        "1 North lost revenue",
        "2 South lost revenue",
        "3 Heart average waiting time",
    ]


def test_leakage_change_breakdown(clean):
    monthly_df = diagnosis.decompose_leakage_change(clean).orderBy(
        "specialty_id", "month_start"
    )
    assert collect_as_strings(
        monthly_df, "leakage_change", "volume_effect", "miss_rate_effect", "fee_effect"
    ) == [
        "-55.00 0.00 0.00 -55.00",
        "-105.00 -77.50 77.50 -105.00",
        "-100.00 -50.00 -50.00 0.00",
    ]


def test_data_profiling(tables):
    feed_df = tables.appointments_raw
    assert collect_as_strings(profiling.missing_values(feed_df)) == ["0 9 4 2 1"]
    duplicates_df = profiling.duplicate_candidates(feed_df)
    assert collect_as_strings(duplicates_df, "appointment_id", "duplicate_rows") == [
        "101 2",
        "102 2",
    ]
    clinic_profile_df = profiling.clinic_slot_profile(
        tables.clinics, tables.slots, feed_df
    )
    assert collect_as_strings(clinic_profile_df) == ["North 8 7 7", "South 4 3 3"]
    assert (
        collect_as_strings(
            profiling.compute_value_distribution(feed_df, "source_channel")
        )[0]
        == "WEB 2"
    )
    case_sensitive_counts = collect_as_strings(
        profiling.compute_value_distribution(
            feed_df, "source_channel", case_sensitive=True
        )
    )
    assert {"WEB 1", "Web 1"} <= set(case_sensitive_counts)


def test_fact_is_identical_when_built_from_materialized_clean_layer(
    tables, clean, fact
):
    assert to_multiset(slot_fact(tables, clean)) == to_multiset(fact)


def test_dedup_is_idempotent_and_ignores_row_order_and_duplicates(spark, awkward_dir):
    feed_df = read_tables(spark, awkward_dir).appointments_raw
    deduped_df = dedup_appointments(feed_df)
    assert to_multiset(
        dedup_appointments(feed_df.union(feed_df).orderBy(rand(1)))
    ) == to_multiset(deduped_df)
    assert to_multiset(dedup_appointments(deduped_df)) == to_multiset(deduped_df)


@pytest.mark.parametrize(
    ("layer", "report", "minimum"),
    [
        ("clean", reports.no_show_ranking, 80),
        ("clean", reports.no_show_by_time, 100),
        ("fact", kpis.doctor_utilization, 120),
        ("fact", reports.low_utilization_doctors, 120),
        (
            "fact",
            lambda df: actions.find_opportunities(df, [actions.no_show_rule()]),
            500,
        ),
    ],
)
def test_minimum_group_sizes(request, layer, report, minimum):
    df = request.getfixturevalue(layer)
    assert [report(repeated(df, n)).count() for n in (minimum - 1, minimum)] == [0, 1]


@pytest.mark.parametrize(
    ("booked", "rates"), [(64_994, [Decimal("0.6499")]), (64_996, [])]
)
def test_utilization_is_rounded_before_threshold_check(fact, booked, rates):
    slots_df = repeated(fact, 100_000).withColumn(
        "is_booked", expr(f"int(n <= {booked})")
    )
    opportunities = actions.find_opportunities(
        slots_df, [actions.utilization_rule()]
    ).collect()
    assert [row.metric_value for row in opportunities] == rates


def test_low_utilization_doctors_limits_to_twelve_rows_despite_ties(fact):
    slots_df = repeated(fact, 15 * 120).withColumns(
        {"doctor_id": expr("n % 15"), "is_booked": expr("int(n % 15 < 5)")}
    )
    doctor_ranks = collect_as_strings(
        reports.low_utilization_doctors(slots_df), "doctor_id", "low_utilization_rank"
    )
    assert doctor_ranks == [
        *(f"{doctor_id} 1" for doctor_id in range(5, 15)),
        "0 2",
        "1 2",
    ]
