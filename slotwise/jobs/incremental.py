"""Apply feed batches to stored tables incrementally, without a full rebuild."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from slotwise.functions.dates import truncate_to_month
from slotwise.operators.joins import narrow_to
from slotwise.operators.skew import partition_by_rows
from slotwise.plans.cleaning import (
    dedup_appointments,
    standardize_text_columns,
    get_valid_slots,
    join_patient_details,
)
from slotwise.plans.fact import slot_fact
from slotwise.plans.kpis import monthly_kpis, with_leakage_change
from slotwise.schema import FEED, FEED_DELTA, Tables
from slotwise.sources.inputs import read_table, read_tables
from slotwise.sources.keyed import KeyedTable, get_distinct_months
from slotwise.sources.scratch import stage
from slotwise.sources.store import Store, open_store


def merge_feed(batch_df: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch into ``bookings``, which stores the top-ranked raw record for each booking.

    Returns the table with a ``merge_action`` of inserted, updated or unchanged for each row. Rows
    track the store versions in which they were inserted and last updated. An incoming record that
    is identical to the stored one is a no-op.
    """
    version = store.version + 1

    def merge_records(existing_df: DataFrame | None) -> DataFrame:
        candidates_df = batch_df.selectExpr(
            *FEED.columns, f"{version} changed_in", f"{version} inserted_in"
        )
        if existing_df is not None:
            candidates_df = candidates_df.unionByName(existing_df)
        return dedup_appointments(
            candidates_df, carry=["changed_in"], inserted_in=F.min("inserted_in")
        )

    bookings_table = KeyedTable(store, "bookings")
    bookings_table.upsert(batch_df, merge_records)
    store.commit()
    merge_action = (
        when(col("inserted_in") == version, "inserted")
        .when(col("changed_in") == version, "updated")
        .otherwise("unchanged")
    )
    return bookings_table.read().select(
        *FEED.columns, merge_action.alias("merge_action")
    )


def store_monthly_kpis(tables: Tables, store: Store) -> None:
    """Initialize a store with bookings and the slot fact, partitioned by slot month, plus the KPIs."""
    feed_df = tables.appointments_raw
    if tables.has_hot_slot:
        bookings_df = _with_slot_date(dedup_appointments(feed_df), tables)
    else:
        partitioned_df = partition_by_rows(feed_df, ["slot_id"], feed_df, tables.slots)
        bookings_df = dedup_appointments(
            _with_slot_date(partitioned_df, tables), carry=["slot_date"]
        )
    store.replace_months("bookings", bookings_df, "slot_date", regroup=False)
    _store_fact(replace(tables, appointments_raw=store.read("bookings")), store)
    kpis_df = monthly_kpis(store.read("slot_fact"))
    store.save("monthly_kpis", kpis_df.withColumn("restated", lit(False)))


def restate_monthly_kpis(
    tables: Tables, batch_df: DataFrame, store: Store
) -> DataFrame:
    """Apply a late-arriving batch to the outputs that ``store_monthly_kpis`` built from ``tables``.

    Returns the stored KPIs, with ``restated`` flagging months whose slots appear in the batch.
    Other months keep their files and metrics, except that the month-over-month change in lost
    revenue is recomputed. The batch is deduplicated against the stored bookings for the affected
    months; the full feed is not read.
    """
    batch_df = stage(_with_slot_date(dedup_appointments(batch_df), tables))
    months = get_distinct_months(batch_df, "slot_date")
    candidates_df = store.read("bookings", months).unionByName(batch_df)
    deduped_df = dedup_appointments(candidates_df, carry=["slot_date"])
    store.replace_months("bookings", deduped_df, "slot_date", regroup=False)

    # The lower bound is redundant, but lets Parquet predicate pushdown skip most historical data.
    pushdown_filter = col("slot_date") >= min(months, default=date.max)
    slots_df = tables.slots.filter(
        pushdown_filter & truncate_to_month("slot_date").isin(*months)
    )
    affected_tables = replace(
        tables, slots=slots_df, appointments_raw=store.read("bookings", months)
    )
    _store_fact(affected_tables, store)

    is_restated = col("month_start").isin(months)
    unaffected_df = store.read("monthly_kpis").filter(~is_restated).drop("restated")
    kpis_df = with_leakage_change(
        unaffected_df.unionByName(monthly_kpis(store.read("slot_fact", months)))
    )
    return store.save("monthly_kpis", kpis_df.withColumn("restated", is_restated))


def _store_fact(tables: Tables, store: Store) -> None:
    """Write the slot fact partitioned by month. The feed in ``tables`` must already be deduplicated.

    Since no deduplication is needed, columns that the fact table omits are never shuffled.
    """
    deduped_df = tables.appointments_raw
    # As in ``join_summary``, the rebalance hint lets Spark split partitions skewed by a hot patient key.
    patients_df = tables.patients.dropDuplicates(["patient_id"]).hint("rebalance")
    enriched_df = join_patient_details(
        deduped_df, replace(tables, patients=patients_df)
    )
    if not tables.has_hot_slot:
        enriched_df = partition_by_rows(
            enriched_df, ["slot_id"], deduped_df, tables.slots
        )
    fact_df = slot_fact(tables, standardize_text_columns(enriched_df))
    store.replace_months("slot_fact", fact_df, "month_start", regroup=False)


def _with_slot_date(bookings_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``slot_date`` to each booking, dropping bookings without a valid slot."""
    slot_dates_df = get_valid_slots(tables).select("slot_id", "slot_date")
    return bookings_df.join(
        narrow_to(slot_dates_df, bookings_df, "slot_id").hint("merge"), "slot_id"
    )


def run_merge_feed_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next feed batch into the stored bookings, loading the full feed on the first run."""
    store = open_store(spark, output_dir, "merge_feed_delta")
    if "bookings" not in store:
        merge_feed(read_table(spark, data_dir, FEED), store)
    return merge_feed(read_table(spark, data_dir, FEED_DELTA), store)


def run_restate_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored fact table and monthly KPIs for the months affected by the next batch."""
    store = open_store(spark, output_dir, "restate_monthly_kpis")
    tables = read_tables(spark, data_dir)
    if "slot_fact" not in store:
        store_monthly_kpis(tables, store)
    return restate_monthly_kpis(tables, read_table(spark, data_dir, FEED_DELTA), store)
