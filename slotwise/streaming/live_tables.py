"""Tables maintained incrementally from the booking feed.

In the ``Tables`` that these jobs take, ``appointments_raw`` is a stream and the rest are static.
The results match the batch plans run over all rows received so far, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.arithmetic import MONEY_TYPE
from slotwise.functions.bookings import (
    UNKNOWN,
    outcome_flags,
    standardize_channel,
    standardize_status,
)
from slotwise.operators.joins import drop_orphans, narrow_to
from slotwise.operators.skew import (
    has_hot_key,
    hint_merge_join_if_large,
    partition_by_rows,
)
from slotwise.operators.unions import union_by_name
from slotwise.plans import cleaning
from slotwise.plans.fact import with_occupancy
from slotwise.plans.kpis import DRILL_DOWN_MEASURES
from slotwise.plans.measures import (
    report,
    build_rollup_aggregates,
    aggregate_totals,
    get_required_totals,
)
from slotwise.plans.profiling import mark_missing, build_missing_value_conditions
from slotwise.schema import BOOKING_KEY, BOOKING_VALUES, FEED, PATIENTS, SLOTS, Tables
from slotwise.sources.inputs import read_table, read_tables
from slotwise.sources.keyed import ChangeSet, KeyedTable, get_distinct_months
from slotwise.sources.store import Store, open_store
from slotwise.streaming.feeds import backfill
from slotwise.streaming.upserts import start_upserts

# Output columns of the live cleaned appointments table.
LIVE_COLUMNS = (
    *BOOKING_KEY,
    "doctor_id",
    "clinic_id",
    "specialty_id",
    "slot_date",
    "appointment_status",
    "cancellation_reason",
    "payment_status",
    "source_channel",
    "expected_fee",
    "booking_lead_days",
    "revenue_lost",
    "copies",
)


def upsert_appointments(tables: Tables, batch: DataFrame, store: Store) -> ChangeSet:
    """Upsert a micro-batch of feed rows into the cleaned ``appointments`` table.

    Each stored row retains the ``raw`` values of its top-ranked duplicate, so later duplicates can
    be ranked against it. Unless a slot is a hot key, deduplication and the join to slots share a
    single shuffle on ``slot_id``.
    """
    tables = replace(
        tables,
        slots=narrow_to(tables.slots, batch, "slot_id"),
        patients=narrow_to(tables.patients, batch, "patient_id"),
    )

    def merge_appointments(existing_df: DataFrame | None) -> DataFrame:
        matched_df = drop_orphans(batch, tables.patients, "patient_id")
        candidates = matched_df.selectExpr(*FEED.columns, "1L AS copies")
        if existing_df is not None:
            candidates = candidates.unionByName(
                existing_df.select(*BOOKING_KEY, "raw.*", "copies")
            )
        if not has_hot_key(batch, ["slot_id"]):
            candidates = partition_by_rows(candidates, ["slot_id"], batch, tables.slots)
        deduped_df = cleaning.dedup_appointments(candidates, copies=F.sum("copies"))
        bookings = cleaning.standardize_text_columns(
            deduped_df.withColumn("raw", struct(*BOOKING_VALUES))
        )
        joined_df = cleaning.join_bookings_to_slots(tables, bookings)
        return joined_df.selectExpr(*LIVE_COLUMNS, "is_available", "raw")

    return KeyedTable(store, "appointments").upsert(batch, merge_appointments)


def read_live_appointments(store: Store) -> DataFrame:
    """Read the current cleaned appointments; ``copies`` counts the feed rows seen for each."""
    return KeyedTable(store, "appointments").read().selectExpr(*LIVE_COLUMNS)


def start_appointments_clean(
    tables: Tables, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table that ``read_live_appointments`` reads.

    A booking is replaced when a higher-ranked duplicate arrives.
    """
    process_batch = partial(upsert_appointments, tables)
    feed = tables.appointments_raw
    return start_upserts(
        feed, output_dir, "stream_appointments_clean", process_batch, every
    )


def start_monthly_kpis(
    tables: Tables, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``clinic_monthly_kpis`` by applying deltas to its underlying stored totals."""
    name = "clinic_monthly_totals"
    keys = ("clinic_id", "month_start")
    measures = DRILL_DOWN_MEASURES
    delta_exprs = [
        f"if(sign > 0, {total}, -{total}) AS {total}"
        for total in get_required_totals(measures)
    ]

    def process_batch(batch: DataFrame, store: Store) -> None:
        changes = aggregate_totals(
            _upsert_and_get_fact_changes(tables, batch, store),
            [*keys, "sign"],
            measures,
        )
        totals = changes.selectExpr(*keys, *delta_exprs)
        if name in store:
            totals = totals.unionByName(store.read(name))
        store.replace(
            name, totals.groupBy(*keys).agg(*build_rollup_aggregates(measures))
        )
        store.replace("clinic_monthly_kpis", report(store.read(name), keys, measures))

    feed = tables.appointments_raw
    return start_upserts(feed, output_dir, "stream_monthly_kpis", process_batch, every)


def start_repeat_no_shows(
    tables: Tables, output_dir: str, every: str | None = None, min_no_shows: int = 2
) -> StreamingQuery:
    """Maintain ``repeat_no_shows``: the patients with at least ``min_no_shows`` no-shows.

    Each micro-batch updates the stored totals and rewrites the rows of only its own patients.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        totals = _upsert_patient_totals(
            upsert_appointments(tables, batch, store), store
        )
        flagged_df = totals.filter(
            col("no_show_appointments") >= min_no_shows
        ).withColumns(
            {
                "first_no_show_date": array_min("days.no_show_date"),
                "last_no_show_date": array_max("days.no_show_date"),
            }
        )
        _get_patient_keyed_table(store, "repeat_no_shows").upsert(
            totals, lambda _: flagged_df.drop("days")
        )

    feed = tables.appointments_raw
    return start_upserts(
        feed, output_dir, "stream_repeat_no_shows", process_batch, every
    )


def repeat_no_shows(store: Store) -> DataFrame:
    """Read the current state of the table maintained by ``start_repeat_no_shows``."""
    return _get_patient_keyed_table(store, "repeat_no_shows").read()


def start_feed_quality(
    feed: DataFrame,
    slots: DataFrame,
    patients: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_quality``: row and data quality issue counts by booking date and channel."""
    name = "feed_quality"
    keys = ("booking_date", "source_channel")
    missing_conditions = build_missing_value_conditions()
    missing_value_metrics = (
        "missing_status",
        "missing_payment_status",
        "missing_expected_fee",
    )
    metric_conditions = {
        "raw_rows": lit(True),
        **{metric: missing_conditions[metric] for metric in missing_value_metrics},
        "unknown_status": standardize_status("appointment_status") == UNKNOWN,
    }
    metrics = (*metric_conditions, "without_slot", "without_patient")
    flagged_feed = feed.select(
        "slot_id",
        "patient_id",
        to_date("booked_at").alias("booking_date"),
        standardize_channel("source_channel").alias("source_channel"),
        *(condition.alias(metric) for metric, condition in metric_conditions.items()),
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        referenced_slots = narrow_to(slots, batch, "slot_id").hint("merge")
        referenced_patients = narrow_to(patients, batch, "patient_id")
        if not has_hot_key(batch, ["slot_id"]):
            batch = partition_by_rows(batch, ["slot_id"], batch, referenced_slots)
        df = mark_missing(batch, referenced_slots, "slot_id", "without_slot")
        df = mark_missing(df, referenced_patients, "patient_id", "without_patient")
        df = df.selectExpr(
            *keys, *(f"bigint({metric}) AS {metric}" for metric in metrics)
        )
        if name in store:
            df = df.unionByName(store.read(name))
        sums = (F.sum(metric).alias(metric) for metric in metrics)
        store.replace(name, df.groupBy(*keys).agg(*sums))

    return start_upserts(
        flagged_feed, output_dir, "stream_feed_quality", process_batch, every
    )


def _get_patient_keyed_table(store: Store, name: str) -> KeyedTable:
    return KeyedTable(store, name, key=["patient_id"], dated_by=None)


def _upsert_patient_totals(changes: ChangeSet, store: Store) -> DataFrame:
    """Apply appointment changes to ``patient_totals`` and return the affected patients' totals.

    A higher-ranked duplicate can retract a no-show, so ``days`` stores subtotals per no-show date,
    with all other appointments grouped under a null date.
    """

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            "patient_id",
            "if(appointment_status = 'no_show', slot_date, NULL) AS no_show_date",
            f"{sign}L AS visits",
            f"{sign} * revenue_lost AS lost",
        )

    def merge_totals(existing_df: DataFrame | None) -> DataFrame:
        dfs = [to_deltas(changes.added, 1)]
        if existing_df is not None:
            dfs += [
                to_deltas(changes.removed, -1),
                existing_df.select("patient_id", inline("days")),
            ]
        return (
            union_by_name(dfs)
            .groupBy("patient_id", "no_show_date")
            .agg(
                F.sum("visits").alias("visits"),
                F.sum("lost").cast(MONEY_TYPE).alias("lost"),
            )
            .filter("visits > 0")
            .groupBy("patient_id")
            .agg(
                F.sum("visits").alias("appointments"),
                expr(
                    "sum(if(no_show_date IS NULL, 0, visits)) AS no_show_appointments"
                ),
                F.sum("lost").cast(MONEY_TYPE).alias("revenue_leakage"),
                collect_list(struct("no_show_date", "visits", "lost")).alias("days"),
            )
        )

    return (
        _get_patient_keyed_table(store, "patient_totals")
        .upsert(changes.added, merge_totals)
        .added
    )


def _upsert_and_get_fact_changes(
    tables: Tables, batch: DataFrame, store: Store
) -> DataFrame:
    """Upsert a micro-batch and return the fact rows that it adds (``sign`` 1) and removes (-1).

    The fact table starts with one unbooked row per slot. A slot's first booking replaces that row,
    and a higher-ranked duplicate replaces the earlier booking. Booked slots are partitioned by
    month, so each batch reads only the partitions it touches.
    """
    slot_columns = ("slot_id", "clinic_id", "slot_date", "is_available")
    removed, added = upsert_appointments(tables, batch, store)
    booked = added.select(*slot_columns).dropDuplicates(["slot_id"])
    if removed is None:
        deltas = [(cleaning.get_valid_slots(tables).select(*slot_columns), 1)]
    else:
        already_booked = store.read(
            "booked_slots", get_distinct_months(added, "slot_date")
        )
        booked = booked.join(
            hint_merge_join_if_large(narrow_to(already_booked, batch, "slot_id")),
            "slot_id",
            "anti",
        )
        deltas = [(removed, -1)]
    deltas += [
        (added, 1),
        (store.append("booked_slots", booked, "slot_date", regroup=False), -1),
    ]
    changes_df = union_by_name(df.withColumn("sign", lit(sign)) for df, sign in deltas)
    return with_occupancy(changes_df).withColumns(outcome_flags("appointment_status"))


def _backfill(
    start: Callable[[Tables, str], StreamingQuery], data_dir: str, store: Store
) -> Store:
    """Run a job over the feed in ``data_dir`` and return the store at its latest version."""
    feed = backfill(data_dir, FEED, store)
    tables = replace(read_tables(store.spark, data_dir), appointments_raw=feed)
    start(tables, store.root).awaitTermination()
    return Store(store.spark, store.root)


def run_stream_appointments_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a cleaned appointments table."""
    store = open_store(spark, output_dir, "stream_appointments_clean")
    return read_live_appointments(_backfill(start_appointments_clean, data_dir, store))


def run_stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into each clinic's monthly KPIs."""
    store = open_store(spark, output_dir, "stream_monthly_kpis")
    return _backfill(start_monthly_kpis, data_dir, store).read("clinic_monthly_kpis")


def run_stream_repeat_no_shows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table of patients with repeated no-shows."""
    store = open_store(spark, output_dir, "stream_repeat_no_shows")
    return repeat_no_shows(_backfill(start_repeat_no_shows, data_dir, store))


def run_stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into daily counts of missing values, unknown statuses and orphan records."""
    store = open_store(spark, output_dir, "stream_feed_quality")
    slots, patients = (
        read_table(spark, data_dir, table) for table in (SLOTS, PATIENTS)
    )
    feed = backfill(data_dir, FEED, store)
    start_feed_quality(feed, slots, patients, store.root).awaitTermination()
    return Store(spark, store.root).read("feed_quality")
