"""Tests for batch job outputs, idempotency and recovery from failures."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from slotwise import read_table, read_tables
from slotwise.jobs import catalog, consolidation, incremental, loading, refresh
from slotwise.plans.constraints import ConstraintError, run_check_tables
from slotwise.schema import CSV_LINES, FEED, TABLES
from slotwise.sources.keyed import KeyedTable
from slotwise.sources.store import Store
from slotwise.sources.views import LAYERS
from tests.networks import (
    make_edge_case_network,
    make_booking,
    make_delivery_lines,
    make_small_network,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    make_dataframe,
    months_read,
    run_reference_sql,
    stop_at,
    collect_as_strings,
    write_tables,
)


def test_full_refresh_resumes_and_publishes_only_on_completion(
    spark, awkward_dir, output_dir, monkeypatch
):
    with stop_at(monkeypatch, refresh, "action_opportunities"), pytest.raises(
        SimulatedJobFailure
    ):
        refresh.run_full_refresh(spark, awkward_dir, output_dir)
    assert list(Store(spark, output_dir)) == []

    # Completed stages are skipped on resume.
    with stop_at(monkeypatch, refresh, "appointments_clean"):
        summary = refresh.run_full_refresh(spark, awkward_dir, output_dir).collect()
    assert len(summary) == 21
    assert len({row.revenue_total for row in summary} - {None}) == 1

    store = Store(spark, output_dir)
    source_tables = read_tables(spark, awkward_dir)
    for row in summary:
        assert store.read(row.output_name).count() == row.row_count
    for name in store:
        if name in refresh.STAGES["load"]:
            assert to_multiset(store.read(name)) == to_multiset(source_tables[name])
        else:
            assert_matches_sql(store.read(name), name, awkward_dir)
    assert_matches_sql(spark.table("v_monthly_kpis"), "monthly_kpis", awkward_dir)

    row_counts = {row.output_name: row.row_count for row in summary}
    catalog_objects = catalog.describe_database(spark).collect()
    assert Counter(row.object_type for row in catalog_objects) == {
        "table": 6,
        "view": 6,
    }
    assert all(
        row.row_count == row_counts[row.object_name.removeprefix("v_")]
        for row in catalog_objects
    )


def test_full_refresh_restarts_when_input_changes(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write_tables(tmp_path / "input", make_small_network())
    Store(spark, output_dir).save("kpi_overview", spark.range(3))
    with stop_at(monkeypatch, refresh, "write_quality_profile"), pytest.raises(
        SimulatedJobFailure
    ):
        refresh.run_full_refresh(spark, input_dir, output_dir)
    assert Store(spark, output_dir).read("kpi_overview").count() == 3

    summary = refresh.run_full_refresh(
        spark, write_tables(input_dir, {}), output_dir
    ).collect()
    nonzero_counts = {
        row.output_name: row.row_count for row in summary if row.row_count
    }
    assert nonzero_counts == {"quality_profile": 22, "kpi_overview": 1}


@pytest.mark.parametrize(
    ("table", "row", "complaint"),
    [
        ("clinics", (1, "Again", "Alpha", "R1", "2020-01-01"), "clinics.primary_key"),
        ("specialties", (3, "HÉART", "1.00", 5), "specialties.uk_specialty_name"),
        ("appointments_raw", make_booking(1, 1, None), "appointments_raw.booked_at"),
    ],
)
def test_full_refresh_rejects_constraint_violations(
    spark, tmp_path, output_dir, table, row, complaint
):
    network = make_small_network()
    network[table].append(row)
    with pytest.raises(ConstraintError, match=complaint):
        refresh.run_full_refresh(
            spark, write_tables(tmp_path / "input", network), output_dir
        )
    assert not Path(output_dir).exists()


def test_check_tables_counts_each_violation_type(spark, tmp_path):
    network = make_small_network()
    network["clinics"] += [(1, "n" * 101, None, "R1", "2020-01-01")] * 2
    network["appointments_raw"] += [
        make_booking(1, 99, "2025-01-01"),
        make_booking(1, None, "2025-01-01"),
    ]
    input_dir = write_tables(tmp_path, network)
    audit_df = run_check_tables(spark, input_dir)
    assert_matches_sql(audit_df, "check_tables", input_dir)
    assert sorted(
        " ".join(map(str, row)) for row in audit_df.collect() if row.violations
    ) == [
        "appointments_raw fk_appointments_raw_slot 1 foreign_key",
        "appointments_raw slot_id 1 not_null",
        "clinics city 2 not_null",
        "clinics clinic_name 2 length",
        "clinics primary_key 1 unique",
    ]


def test_create_tables_resets_existing_database_objects(spark, small_dir, output_dir):
    spark.sql("CREATE DATABASE clinics_test")
    spark.sql("CREATE VIEW clinics_test.slots AS SELECT 1 AS stale")
    spark.sql(
        "CREATE VIEW clinics_test.v_slot_fact AS SELECT * FROM clinics_test.slots"
    )
    source_tables = read_tables(spark, small_dir)
    store = Store(spark, output_dir)
    created_tables = catalog.create_tables(source_tables, store, "clinics_test")
    catalog.create_tables(created_tables, store, "clinics_test")
    assert not spark.catalog.tableExists("clinics_test.v_slot_fact")
    for table in TABLES:
        assert to_multiset(spark.table(f"clinics_test.{table.name}")) == to_multiset(
            source_tables[table.name]
        )


def test_registered_views_match_reference_sql(spark, awkward_dir):
    published = catalog.run_register_views(spark, awkward_dir).collect()
    summary = {row.view_name: row for row in published}
    assert len({row.revenue_total for row in summary.values()} - {None}) == 1
    for layer in LAYERS:
        expected = run_reference_sql(layer, awkward_dir)
        view_summary = summary[f"v_{layer}"]
        assert view_summary.row_count == len(expected)
        assert view_summary.column_names == ",".join(expected.column_names)
        assert_matches_sql(spark.sql(f"SELECT * FROM v_{layer}"), layer, awkward_dir)


def test_persistent_views_reflect_table_updates_across_sessions(
    spark, awkward_dir, tmp_path, output_dir
):
    network = make_edge_case_network()
    network["appointments_raw"] += network["appointments_delta"]
    input_dirs = {
        "loaded": awkward_dir,
        "appended": write_tables(tmp_path / "both", network),
    }
    catalog.publish_database(
        read_tables(spark, input_dirs["appended"]), Store(spark, output_dir)
    )
    report = catalog.run_publish_database(spark, awkward_dir, output_dir).collect()

    assert len(report) == 24
    for row in report:
        if row.object_type == "view":
            assert row.row_count == len(
                run_reference_sql(row.object_name[2:], input_dirs[row.phase])
            )
        else:
            assert (
                row.row_count
                == read_tables(spark, input_dirs[row.phase])[row.object_name].count()
            )
    assert (
        len({(row.phase, row.revenue_total) for row in report if row.revenue_total})
        == 2
    )

    new_session = spark.newSession()
    temp_views = catalog.register_views(read_tables(spark, awkward_dir))
    for layer in LAYERS:
        view_df = new_session.table(f"slotwise.v_{layer}")
        assert view_df.dtypes == temp_views[f"v_{layer}"].dtypes
        assert_matches_sql(view_df, layer, input_dirs["appended"])


def test_load_tables_stores_delivered_rows_with_schema_types(
    spark, small_dir, output_dir
):
    lines_df = make_dataframe(
        spark, CSV_LINES, make_delivery_lines({7: make_small_network()})
    )
    loading.load_tables(lines_df, Store(spark, output_dir))
    for table in TABLES:
        stored_df = Store(spark, output_dir).read(table.name)
        source_df = read_table(spark, small_dir, table).replace("", None)
        expected_df = source_df.selectExpr("7L AS delivery_id", "*")
        assert (stored_df.dtypes, to_multiset(stored_df)) == (
            expected_df.dtypes,
            to_multiset(expected_df),
        )


def test_quarantine_cascades_from_a_rejected_clinic(spark, output_dir):
    network = make_small_network()
    network["clinics"][0] = "1,North,Alpha,R1,2020-02-30"
    network["patients"].append("02,returning,2020-01-01,75+,Gamma")
    lines_df = make_dataframe(spark, CSV_LINES, make_delivery_lines({7: network}))
    rejected_df = loading.quarantine_bad_records(lines_df, Store(spark, output_dir))
    assert sorted(
        collect_as_strings(rejected_df.groupBy("table_name", "reason").count())
    ) == [
        "appointments_raw orphan 7",
        "clinics unfit_value 1",
        "doctors orphan 1",
        "patients duplicate_key 1",
        "slots orphan 5",
    ]
    store = Store(spark, output_dir)
    assert [store.read(table.name).count() for table in TABLES] == [1, 2, 1, 2, 4, 3]


def test_saving_a_delivery_is_atomic_and_idempotent(spark, output_dir, monkeypatch):
    def save_deliveries(deliveries):
        lines_df = make_dataframe(spark, CSV_LINES, make_delivery_lines(deliveries))
        report_df = loading.save_tables(lines_df, Store(spark, output_dir))
        return sorted(collect_as_strings(report_df.filter("table_name = 'slots'")))

    deliveries = {1: make_small_network(), 2: make_small_network() | {"doctors": []}}
    with stop_at(monkeypatch, Store, "append", call=6), pytest.raises(
        SimulatedJobFailure
    ):
        save_deliveries(deliveries)
    assert list(Store(spark, output_dir)) == []
    assert save_deliveries(deliveries) == ["1 slots True 9 9", "2 slots False 9 0"]
    assert save_deliveries(deliveries | {2: make_small_network()}) == [
        "1 slots True 9 9",
        "2 slots True 9 9",
    ]


def test_changed_delivery_is_fully_replaced_or_removed(spark, output_dir):
    def save_feed(*bookings):
        deliveries = {
            1: make_small_network() | {FEED.name: bookings},
            2: make_small_network(),
        }
        store = Store(spark, output_dir)
        report_df = loading.save_tables(
            make_dataframe(spark, CSV_LINES, make_delivery_lines(deliveries)), store
        )
        assert all(
            row.stored_rows == row.records * row.committed
            for row in report_df.collect()
        )
        stored_df = store.read(FEED.name)
        assert stored_df.filter("delivery_id = 2").count() == 10
        return sorted(
            collect_as_strings(stored_df.filter("delivery_id = 1"), "expected_fee")
        )

    first, second, edited = (
        make_booking(1, 1, "2025-01-01 08:00:00", fee=fee) for fee in (1, 2, 3)
    )
    assert save_feed(first) == ["1.00"]
    assert save_feed(first, second) == ["1.00", "2.00"]
    assert save_feed(first, edited) == ["1.00", "3.00"]
    assert save_feed(first, edited, "a broken line") == []


def test_consolidation_remaps_all_ids_and_deduplicates_only_specialties(
    spark, output_dir
):
    overlapping_network = make_small_network()
    overlapping_network["specialties"] = [
        (1, "Skin ", "7.00", 45),
        (2, "HÉART", "9.00", 30),
    ]
    deliveries = {
        5: make_small_network(),
        3: overlapping_network,
        4: make_small_network() | {"doctors": []},
    }
    lines_df = make_dataframe(spark, CSV_LINES, make_delivery_lines(deliveries))
    store = Store(spark, output_dir)
    id_map = consolidation.consolidate_deliveries(lines_df, store).collect()
    network_dir = consolidation.get_network_dir(Store(spark, output_dir))
    network = read_tables(spark, network_dir)

    assert [network[table.name].count() for table in TABLES] == [4, 3, 4, 4, 18, 20]
    assert sorted(collect_as_strings(network.specialties, "specialty_name")) == [
        "HÉART",
        "Skin",
        "Skin ",
    ]
    assert run_check_tables(spark, network_dir).filter("violations > 0").collect() == []
    network_ids = {row[:3]: row.network_id for row in id_map}
    assert (
        len(network_ids) == len(id_map) == 50 and len(set(network_ids.values())) == 49
    )
    feed_counts = {row[:3]: row.feed_rows for row in id_map}
    assert feed_counts[5, "specialties", 1] == feed_counts[3, "specialties", 2] == 7 + 3
    assert [feed_counts[5, table.name, 1] for table in TABLES[:-1]] == [7, 10, 7, 5, 2]
    assert (feed_counts[5, FEED.name, 101], feed_counts[5, "slots", 8]) == (2, 0)
    expected = [
        (
            network_ids[delivery_id, FEED.name, row[0]],
            network_ids[delivery_id, "slots", row[1]],
            row[4],
        )
        for delivery_id in (3, 5)
        for row in make_small_network()[FEED.name]
    ]
    stored_df = network.appointments_raw.select(
        "appointment_id", "slot_id", "appointment_status"
    )
    assert to_multiset(stored_df) == to_multiset(expected)
    assert to_multiset(
        consolidation.consolidate_deliveries(lines_df.repartition(3), store)
    ) == to_multiset(id_map)


def test_consolidation_returns_no_rows_without_deliveries(spark, empty_dir):
    assert consolidation.run_consolidate_deliveries(spark, empty_dir).collect() == []


def test_kpi_overview_is_computed_per_valid_delivery(spark, tmp_path):
    high_fee_network = make_small_network()
    high_fee_network["specialties"][1] = '"02",Skin,1000,30'
    deliveries = {
        1: make_small_network(),
        2: high_fee_network,
        3: make_small_network() | {"patients": []},
        4: {},
    }
    input_dir = write_tables(tmp_path, {"csv_lines": make_delivery_lines(deliveries)})
    assert sorted(
        collect_as_strings(loading.run_delivery_kpi_overview(spark, input_dir))
    ) == [
        "1 8 2 0.2500 0.3750 1.0000 8.6 8.6 515.00",
        "2 8 2 0.2500 0.3750 1.0000 8.6 8.6 1415.00",
        "4 0 None None None None None None None",
    ]


def test_interrupted_merge_leaves_target_table_unchanged(
    spark, awkward_dir, output_dir, monkeypatch
):
    with stop_at(monkeypatch, Store, "commit", call=2), pytest.raises(
        SimulatedJobFailure
    ):
        incremental.run_merge_feed_delta(spark, awkward_dir, output_dir)
    original_df = (
        KeyedTable(Store(spark, output_dir), "bookings").read().select(FEED.columns)
    )
    assert_matches_sql(original_df, "dedup_appointments", awkward_dir)

    merged_df = incremental.run_merge_feed_delta(spark, awkward_dir, output_dir)
    assert_matches_sql(merged_df, "merge_feed_delta", awkward_dir)
    assert set(collect_as_strings(merged_df, "merge_action")) == {
        "inserted",
        "updated",
        "unchanged",
    }
    rerun_df = incremental.run_merge_feed_delta(spark, awkward_dir, output_dir)
    assert set(collect_as_strings(rerun_df, "merge_action")) == {"unchanged"}
    assert to_multiset(rerun_df.drop("merge_action")) == to_multiset(
        merged_df.drop("merge_action")
    )


def test_restatement_rewrites_only_affected_month_partitions(
    spark, awkward_dir, tmp_path, output_dir, monkeypatch
):
    network = make_edge_case_network()
    network["appointments_raw"] += network["appointments_delta"]
    combined_dir = write_tables(tmp_path / "both", network)
    with stop_at(monkeypatch, Store, "commit", call=2), pytest.raises(
        SimulatedJobFailure
    ):
        incremental.run_restate_monthly_kpis(spark, awkward_dir, output_dir)
    store_before = Store(spark, output_dir)

    row_counts = []
    for _ in range(2):
        with months_read(monkeypatch) as scanned_months:
            kpis_df = incremental.run_restate_monthly_kpis(
                spark, awkward_dir, output_dir
            )
        assert (
            scanned_months["bookings"]
            == scanned_months["slot_fact"]
            == {"2025-02-01", "2025-06-01"}
        )
        store = Store(spark, output_dir)
        row_counts.append({name: store.read(name).count() for name in store})
        assert row_counts[-1] == row_counts[0]
        assert_matches_sql(kpis_df.drop("restated"), "monthly_kpis", combined_dir)
        # June is referenced only by an orphan row whose patient does not exist.
        restated_months = sorted(
            row.month_start for row in kpis_df.filter("restated").collect()
        )
        assert restated_months == [date(2025, 2, 1), date(2025, 6, 1)]

    store_after = Store(spark, output_dir)
    assert_matches_sql(store_after.read("slot_fact"), "slot_fact", combined_dir)
    for month in store_after.months("slot_fact"):
        was_rewritten = store_before.folders(
            "slot_fact", [month]
        ) != store_after.folders("slot_fact", [month])
        assert was_rewritten == (month in restated_months)


@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_empty_batch_restates_no_months(spark, request, folder):
    folder = request.getfixturevalue(folder)
    kpis_df = incremental.run_restate_monthly_kpis(spark, folder)
    assert_matches_sql(
        kpis_df.filter("NOT restated").drop("restated"), "monthly_kpis", folder
    )
