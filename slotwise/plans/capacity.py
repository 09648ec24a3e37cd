"""Capacity reports: slot utilization, idle slots, waiting backlog and waitlist backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    lead,
    min_by,
    row_number,
    to_date,
)

from slotwise.functions.arithmetic import MONEY_TYPE, ratio
from slotwise.functions.dates import explode_date_range
from slotwise.operators.joins import join_summary, spread
from slotwise.operators.numbering import with_row_number_in_group
from slotwise.operators.queues import ROWS_PER_TASK, allocate_openings
from slotwise.plans.cleaning import (
    get_known_patient_bookings,
    join_bookings_to_slots,
    read_clean_appointments,
)
from slotwise.plans.fact import aggregate_slot_occupancy
from slotwise.schema import BOOKING_KEY, Tables
from slotwise.sources.inputs import read_tables
from slotwise.sources.scratch import stage

# A service is one specialty at one clinic.
SERVICE_KEY = ("clinic_id", "specialty_id")


def effective_utilization(tables: Tables) -> DataFrame:
    """Count available slots by clinic and month, classifying each slot by its best outcome."""
    slots = aggregate_slot_occupancy(
        tables,
        attended=F.sum("is_attended"),
        no_shows=F.sum("is_no_show"),
        standing=expr("count_if(is_cancelled = 0)"),
    )
    slot_conditions = {
        "attended_slots": "attended > 0",
        "no_show_slots": "attended = 0 AND no_shows > 0",
        "unknown_slots": "attended = 0 AND no_shows = 0 AND standing > 0",
        "cancelled_slots": "standing = 0",
        "unused_slots": "is_unused = 1",
        "overbooked_slots": "standing > 1",
    }
    return (
        slots.filter("is_available = 1")
        .groupBy("clinic_id", "month_start")
        .agg(
            count("*").alias("available_slots"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in slot_conditions.items()
            ),
        )
        .withColumn("attended_rate", ratio("attended_slots", "available_slots"))
    )


def cancelled_slot_recovery(clean: DataFrame) -> DataFrame:
    """Count cancelled slots that were rebooked and sum the recovered revenue for each service.

    A replacement is an uncancelled booking made after the slot's earliest cancelled one.
    """
    bookings = stage(
        clean.selectExpr(
            "slot_id",
            *SERVICE_KEY,
            "booked_at",
            "is_cancelled",
            "is_attended * expected_fee AS earned",
        )
    )
    cancelled = (
        bookings.filter("is_cancelled = 1")
        .groupBy("slot_id", *SERVICE_KEY)
        .agg(F.min("booked_at").alias("first_cancelled"))
    )
    refilled = (
        join_summary(
            bookings.filter("is_cancelled = 0"),
            cancelled.drop(*SERVICE_KEY),
            ["slot_id"],
        )
        .filter("booked_at > first_cancelled")
        .transform(spread)
        .groupBy(*SERVICE_KEY)
        .agg(
            count_distinct("slot_id").alias("refilled_slots"),
            F.sum("earned").alias("earned"),
        )
    )
    return (
        cancelled.groupBy(*SERVICE_KEY)
        .agg(count("*").alias("cancelled_slots"))
        .join(refilled, list(SERVICE_KEY), "left")
        .fillna(0, ["refilled_slots", "earned"])
        .withColumn("refill_rate", ratio("refilled_slots", "cancelled_slots"))
        .withColumn("recovered_revenue", col("earned").cast(MONEY_TYPE))
        .drop("earned")
    )


def idle_slot_runs(tables: Tables, min_slots: int = 2) -> DataFrame:
    """Find runs of at least ``min_slots`` consecutive unused slots per doctor and day.

    A booked or blocked slot ends a run; a time gap between slots does not.
    """
    day_window = Window.partitionBy("doctor_id", "slot_date").orderBy(
        "slot_start", "slot_id"
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Gaps and islands: slots in a run share the same running count of booked or blocked slots.
    window_columns = {
        "run": expr("sum(1 - is_unused)").over(running_window),
        "place": row_number().over(day_window),
    }
    return (
        aggregate_slot_occupancy(tables)
        .withColumns(window_columns)
        .filter("is_unused = 1")
        .groupBy("doctor_id", "slot_date", "run")
        .agg(
            min_by("slot_id", "place").alias("first_slot_id"),
            F.min("slot_start").alias("run_start"),
            F.max("slot_end").alias("run_end"),
            count("*").alias("idle_slots"),
            F.sum("standard_fee").alias("idle_value"),
        )
        .filter(col("idle_slots") >= min_slots)
        .drop("run")
    )


def daily_waiting_backlog(clean: DataFrame) -> DataFrame:
    """Compute each specialty's daily backlog of bookings that are made but not yet due.

    Each booking emits one delta when it enters the backlog and one when it leaves. Running sums of
    the deltas give the daily totals without exploding each booking into a row per day waited.
    """
    deltas = (
        clean.filter("booking_lead_days > 0")
        .withColumn("booked_on", to_date("booked_at"))
        .selectExpr("*", "stack(2, booked_on, 1, slot_date, -1) AS (day, sign)")
        .groupBy("specialty_id", "day")
        .agg(
            F.sum("sign").alias("waiting"),
            expr("sum(if(sign > 0, expected_fee, -expected_fee))").alias("revenue"),
            expr("sum(sign * unix_date(booked_on))").alias("booking_days"),
        )
    )
    specialty_window = Window.partitionBy("specialty_id").orderBy("day")
    running_totals = {
        name: F.sum(name).over(specialty_window)
        for name in ("waiting", "revenue", "booking_days")
    }
    days_waited = "waiting * unix_date(backlog_date) - booking_days"
    return (
        deltas.withColumns(
            {**running_totals, "until": date_sub(lead("day").over(specialty_window), 1)}
        )
        .filter("waiting > 0")
        .withColumn("backlog_date", explode_date_range("day", "until"))
        .select(
            "specialty_id",
            "backlog_date",
            col("waiting").alias("waiting_appointments"),
            col("revenue").cast(MONEY_TYPE).alias("waiting_revenue"),
            ratio(days_waited, "waiting", places=1).alias("avg_days_waited"),
        )
    )


def build_waitlist_backfill(
    tables: Tables, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Match freed slots, in chronological order, to the longest-waiting bookings in their service.

    A slot is freed if it is available and all its bookings are cancelled. A booking is eligible if
    it was made before the slot date and is due after it, and gets at most one offer. Unmatched
    slots have null booking columns.
    """
    slot_columns = (*SERVICE_KEY, "slot_id", "slot_date", "slot_start")
    priority_columns = ("booked_at", "appointment_id", "slot_id", "patient_id")
    joined = join_bookings_to_slots(tables, get_known_patient_bookings(tables))
    bookings = stage(
        joined.select(
            *dict.fromkeys([*slot_columns, *priority_columns]),
            "is_available",
            "is_cancelled",
        )
    )

    cancelled = (
        bookings.filter("is_available = 1")
        .groupBy(*slot_columns)
        .agg(F.min("is_cancelled").alias("all_cancelled"))
        .filter("all_cancelled = 1")
        .selectExpr(
            *SERVICE_KEY, "slot_date AS day", "slot_start", "slot_id AS freed_slot_id"
        )
    )
    sort_columns = ("slot_start", "freed_slot_id")
    freed_slots = stage(
        with_row_number_in_group(
            cancelled, [*SERVICE_KEY, "day"], sort_columns, "place"
        )
    )
    openings = freed_slots.groupBy(*SERVICE_KEY, "day").agg(count("*").alias("places"))
    waitlist = bookings.filter("is_cancelled = 0").selectExpr(
        *SERVICE_KEY,
        *BOOKING_KEY,
        "date(booked_at) AS joined_on",
        "slot_date AS due_on",
    )
    offers = allocate_openings(
        waitlist, openings, SERVICE_KEY, priority_columns, rows_per_task
    )
    return freed_slots.join(offers, [*SERVICE_KEY, "day", "place"], "left").selectExpr(
        "freed_slot_id", *BOOKING_KEY, "datediff(due_on, day) AS days_saved"
    )


def run_effective_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of available slots by clinic and month."""
    return effective_utilization(read_tables(spark, data_dir))


def run_cancelled_slot_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often cancelled slots are rebooked."""
    return cancelled_slot_recovery(read_clean_appointments(spark, data_dir))


def run_idle_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive unused slots that could be closed or moved."""
    return idle_slot_runs(read_tables(spark, data_dir))


def run_daily_waiting_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of upcoming bookings by specialty and day."""
    return daily_waiting_backlog(read_clean_appointments(spark, data_dir))


def run_waitlist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each freed slot with the waiting booking it should be offered to."""
    return build_waitlist_backfill(read_tables(spark, data_dir))
