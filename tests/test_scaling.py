"""Tests for physical plan properties that affect performance on large tables."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from slotwise import read_tables
from slotwise.cli import discover_queries
from slotwise.operators import skew
from slotwise.operators.joins import (
    join_lookup,
    join_salted,
    join_summary,
    narrow_to,
    spread,
)
from slotwise.plans import actions, kpis, profiling, schedules
from slotwise.plans.fact import slot_fact
from slotwise.schema import BOOKING_KEY
from tests.support import assert_matches_sql, settings

# Simulate large tables: disable auto-broadcast and lower the skewed partition threshold to 20 KB.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def tables(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield read_tables(spark, awkward_dir)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_action_rules_share_scans_without_forcing_broadcast(tables, capsys):
    plan = get_final_plan(actions.action_shortlist(slot_fact(tables)), capsys)
    assert plan.count("FileScan") == 6
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_ranking_all_actions_reads_each_table_once(tables, capsys):
    plan = get_final_plan(actions.action_opportunities(slot_fact(tables)), capsys)
    assert plan.count("FileScan") == 6


def test_feed_is_shuffled_only_by_patient_and_slot(tables, capsys):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_final_plan(slot_fact(tables), capsys)
    )
    # Each join key appears twice because both sides of its join are shuffled.
    assert [shuffle_keys.count(key) for key in BOOKING_KEY] == [0, 2, 2, 0]


def test_hot_slot_is_detected_in_highly_compressed_input(spark, tables, output_dir):
    spark.range(1_000_000).selectExpr("1L AS slot_id").write.parquet(output_dir)
    feed_df = spark.read.parquet(output_dir)
    assert (
        skew.is_small(feed_df)
        and replace(tables, appointments_raw=feed_df).has_hot_slot
    )


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(
    tables, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    plan = get_final_plan(kpis.kpi_overview(slot_fact(tables)), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(slot_id\S+ appointment_id.*\n.*[pP]artial", plan
    )


def test_utilization_prunes_non_key_feed_columns(tables, capsys):
    assert "payment_status" not in get_final_plan(
        kpis.doctor_utilization(slot_fact(tables)), capsys
    )


@pytest.mark.parametrize("hot_key", ["patient_id", "slot_id"])
def test_hot_key_triggers_skew_join(spark, tables, capsys, monkeypatch, hot_key):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10_000)
    key_exprs = {
        "appointment_id": "id",
        "slot_id": "id % 2000",
        "patient_id": "id % 199",
    }
    key_exprs[hot_key] = f"if(id % 3 = 0, 1, {key_exprs[hot_key]})"
    non_key_df = tables.appointments_raw.drop(*key_exprs)
    feed_df = spark.range(60_000, numPartitions=16).select(
        *(F.expr(expr).alias(key) for key, expr in key_exprs.items()),
        *(
            lit(None).cast(data_type).alias(column)
            for column, data_type in non_key_df.dtypes
        ),
    )
    overview_df = kpis.kpi_overview(
        slot_fact(replace(tables, appointments_raw=feed_df))
    )
    assert f"Join(skew=true) [{hot_key}" in get_final_plan(overview_df, capsys)


@pytest.mark.parametrize(
    "name",
    [
        "appointments_clean",
        "slot_fact",
        "rebooking_after_miss",
        "linked_booking_clusters",
        "quarantine_bad_records",
        "save_tables",
    ],
)
def test_hot_key_plans_match_reference_sql(
    spark, tables, awkward_dir, monkeypatch, name
):
    assert not skew.has_hot_key(tables.appointments_raw, BOOKING_KEY)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    assert skew.has_hot_key(tables.appointments_raw, BOOKING_KEY)
    assert_matches_sql(discover_queries()[name](spark, awkward_dir), name, awkward_dir)


def test_join_summary_uses_skew_join_for_hot_key(spark, tables, capsys):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.selectExpr("sum(id + count)"), capsys
    )


def test_skew_join_applies_when_followed_by_group_by_on_join_key(spark, tables, capsys):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = spread(skewed_df.join(spark.range(500).toDF("key"), "key"))
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum("id"), capsys)


def test_salted_join_distributes_hot_key_regardless_of_byte_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10_000)
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = (
        spark.range(30_000).selectExpr("id AS key", "true AS found").hint("merge")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], "id", "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count("found")
        )
        _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (60_000, 40_000) and max(
        row_counts
    ) < 10_000


def test_hot_key_salt_shares_are_proportional_to_row_counts(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 600, 0, if(id < 800, 1, id)) AS key"
    )
    assert dict(skew.find_hot_keys(skewed_df, ["key"], "share").collect()) == {
        0: 0.75,
        1: 0.25,
    }


def test_lookup_join_broadcasts_if_small_else_distributes_identical_rows(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10_000)
    skewed_df = spark.range(60_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "true AS found")
    assert "hashpartitioning" not in get_final_plan(
        join_lookup(skewed_df, lookup_df, ["key"]), capsys
    )
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count("found")
        )
        _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert joined_df.columns == ["key", "found"]
    assert (sum(row_counts), sum(match_counts)) == (60_000, 40_000) and max(
        row_counts
    ) < 12_500


def test_parent_table_is_prefiltered_only_for_small_batches(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 1000)
    parent_df = spark.range(10_000)
    assert narrow_to(parent_df, spark.range(10), "id").count() == 10
    assert narrow_to(parent_df, spark.range(5_000), "id") is parent_df


def test_plans_avoid_cartesian_and_broadcast_joins(tables, capsys):
    for result_df in (
        schedules.find_doctor_slot_overlaps(tables.slots),
        schedules.roster_coverage(tables.doctors, tables.slots),
        profiling.feed_reconciliation(tables),
    ):
        assert not re.search("Broadcast|Cartesian", get_final_plan(result_df, capsys))
