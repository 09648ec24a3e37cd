"""Tests that shuffles of wide rows are minimized and task sizes stay bounded as tables grow."""

import re
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from slotwise import read_tables
from slotwise.jobs import catalog, incremental, refresh
from slotwise.operators import joins, skew
from slotwise.plans.fact import aggregate_slot_occupancy
from slotwise.plans.rule_reviews import run_occupancy_flags
from slotwise.schema import FEED
from slotwise.sources.csv_files import read_csv
from slotwise.sources.keyed import KeyedTable
from slotwise.sources.store import Store
from slotwise.streaming import live_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_dataframe,
    settings,
    get_shuffle_columns,
    shuffles_by_table,
    write_csv_file,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tables(spark, awkward_dir):
    return read_tables(spark, awkward_dir)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def get_shuffle_write_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def filter_shuffles_with_column(column, shuffles):
    return [columns for columns in shuffles if column in columns]


@pytest.mark.parametrize("buckets", [1, 16, joins.ORPHAN_BUCKETS])
def test_drop_orphans_is_exact_despite_bucket_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr(joins, "ORPHAN_BUCKETS", buckets)
    child_df = spark.range(200).selectExpr(
        "id % 100 AS value", "nullif(id % 50, 7) AS key"
    )
    parent_df = spark.range(90).selectExpr("nullif(id % 45, 3) AS key")
    with settings(spark, NO_BROADCAST_SETTINGS):
        matched_rows = to_multiset(joins.drop_orphans(child_df, parent_df, "key"))
    assert matched_rows == to_multiset(child_df.filter("key < 45 AND key <> 3"))


def test_batch_is_cleaned_in_one_shuffle(
    spark, tables, awkward_dir, output_dir, monkeypatch
):
    store = Store(spark, output_dir)
    with shuffles_by_table(monkeypatch) as shuffles:
        live_tables.upsert_appointments(tables, tables.appointments_raw, store)
    booking_shuffles = filter_shuffles_with_column(
        "appointment_id", shuffles["appointments"]
    )
    assert sum("_month" not in columns for columns in booking_shuffles) == 1
    stored_df = live_tables.read_live_appointments(store)
    assert_matches_sql(stored_df, "stream_appointments_clean", awkward_dir)


def test_live_tables_are_written_without_a_shuffle_by_month(
    spark, small_dir, monkeypatch
):
    with shuffles_by_table(monkeypatch) as shuffles:
        kpis_df = live_tables.run_stream_monthly_kpis(spark, small_dir)
    for name in ("appointments", "booked_slots"):
        assert shuffles[name] and not filter_shuffles_with_column(
            "_month", shuffles[name]
        )
    assert_matches_sql(kpis_df, "stream_monthly_kpis", small_dir)


def test_large_upsert_of_new_keys_does_not_shuffle_stored_rows(spark, output_dir):
    def make_wide_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", "id % 2 AS part", "sha2(string(id), 512) v"
        )

    table = KeyedTable(Store(spark, output_dir), "wide", ["id", "part"], dated_by=None)
    table.upsert(make_wide_df(0, 50_000), lambda _: make_wide_df(0, 50_000))
    table.store.commit()
    batch_df = make_wide_df(49_990, 99_990).selectExpr("id", "0L AS part", "v")
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        removed_df, _ = table.upsert(batch_df, lambda _: batch_df)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000 * 128 / 4
    assert to_multiset(removed_df) == to_multiset(
        make_wide_df(49_990, 50_000).filter("part = 0")
    )


def test_restatement_does_not_shuffle_name_columns_or_deduplicated_rows(
    spark, tables, awkward_dir, output_dir, monkeypatch
):
    store = Store(spark, output_dir)
    with shuffles_by_table(monkeypatch) as shuffles:
        incremental.store_monthly_kpis(tables, store)
    for name in ("bookings", "slot_fact"):
        assert len(filter_shuffles_with_column("appointment_id", shuffles[name])) == 1
    assert not {"doctor_name", "clinic_name", "source_channel"} & set().union(
        *shuffles["slot_fact"]
    )
    assert_matches_sql(store.read("slot_fact"), "slot_fact", awkward_dir)


def test_persistent_views_reuse_shuffles(
    spark, tables, output_dir, monkeypatch, capsys
):
    reports = []

    def capture_control_totals(results, original=catalog.control_totals):
        reports.append(original(results))
        return reports[-1]

    monkeypatch.setattr(catalog, "control_totals", capture_control_totals)
    catalog.publish_database(tables, Store(spark, output_dir), "shared_shuffles")
    catalog.describe_database(spark, "shared_shuffles")
    reports[0].explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    shuffle_origins = re.findall(
        r"- Exchange hashpartitioning\(slot_id[^)]*\), (\w+)", plan
    )
    # One shuffle of the feed and two of the slots: one for the clean layer, one for all other views.
    assert sorted(shuffle_origins) == [
        "ENSURE_REQUIREMENTS",
        "ENSURE_REQUIREMENTS",
        "REPARTITION_BY_COL",
    ]


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_single_line_csv_records_are_read_without_a_shuffle(
    spark, tmp_path, batch_rows
):
    # Synthetic values: mostly random text that compresses poorly, plus a few multiline strings.
    reasons = [
        Random(n).randbytes(500).hex() if n % 50 else "a\nb\nc" for n in range(600)
    ]
    feed_rows = [
        (1, 1, 1, "2025-01-01 08:00:00", None, text, None, None, None)
        for text in reasons
    ]
    for file_index in range(3):
        write_csv_file(tmp_path / f"{file_index}.csv", FEED, feed_rows[file_index::3])
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "60k",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, split_settings):
        assert to_multiset(read_csv(spark, str(tmp_path), FEED)) == to_multiset(
            make_dataframe(spark, FEED, feed_rows)
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, reasons)) / 10


def test_full_refresh_joins_slots_and_bookings_once(
    spark, small_dir, output_dir, monkeypatch
):
    with shuffles_by_table(monkeypatch) as shuffles:
        refresh.full_refresh(spark, small_dir, Store(spark, output_dir), "one_join")
    slot_shuffles = [
        columns
        for table_shuffles in shuffles.values()
        for columns in filter_shuffles_with_column("slot_id", table_shuffles)
    ]
    assert (
        len(filter_shuffles_with_column("weekday_name", slot_shuffles))
        == len(filter_shuffles_with_column("expected_fee", slot_shuffles))
        == 1
    )


def test_feed_quality_slot_lookup_has_bounded_partition_size(
    spark, awkward_dir, small_tasks, monkeypatch
):
    partition_sizes = []

    def spy_on_mark_missing(*args, original=live_tables.mark_missing):
        marked_df = original(*args)
        partition_sizes.append(
            get_max_partition_size(marked_df.select("slot_id").distinct())
        )
        return marked_df

    monkeypatch.setattr(live_tables, "mark_missing", spy_on_mark_missing)
    quality_df = live_tables.run_stream_feed_quality(spark, awkward_dir)
    assert max(partition_sizes) < 3 * skew.ROWS_PER_TASK
    assert_matches_sql(quality_df, "stream_feed_quality", awkward_dir)


def test_prefiltering_does_not_shuffle_parent_table(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 1000)
    parent_df = spark.range(10_000).selectExpr("id % 9000 AS id", "rand(0) AS detail")
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert not filter_shuffles_with_column(
            "detail",
            get_shuffle_columns(joins.narrow_to(parent_df, spark.range(10), "id")),
        )


def test_slot_booking_join_has_bounded_partition_size(
    spark, tables, awkward_dir, small_tasks
):
    assert (
        get_max_partition_size(aggregate_slot_occupancy(tables).filter("is_booked = 1"))
        < skew.ROWS_PER_TASK
    )
    assert_matches_sql(
        run_occupancy_flags(spark, awkward_dir), "occupancy_flags", awkward_dir
    )
