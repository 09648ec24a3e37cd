"""Patient access metrics based on slot availability rather than actual bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from slotwise.functions.dates import explode_date_range
from slotwise.operators.unions import union_by_name
from slotwise.plans.fact import aggregate_slot_occupancy
from slotwise.schema import Tables
from slotwise.sources.inputs import read_tables
from slotwise.sources.scratch import stage

_ORDINALS = ("first", "second", "third")


def next_open_slots(tables: Tables) -> DataFrame:
    """Return the open slot count and days to the first and third open slot, per doctor and day.

    An available slot is open until its date or the day of its first booking, whichever is earlier.
    In reverse chronological order, the set of open slots therefore only grows. A running count and
    three running minimums over a few rows per day give the daily metrics without exploding each
    slot into one row per day that it is open.
    """
    slots = stage(
        aggregate_slot_occupancy(tables, first_booked=F.min("booked_at"))
        .filter("is_available = 1")
        .select(
            "doctor_id",
            least("slot_date", to_date("first_booked")).alias("day"),
            struct("slot_date", "slot_start", "slot_id").alias("slot"),
        )
    )
    slot_rank = row_number().over(
        Window.partitionBy("doctor_id", "day").orderBy("slot")
    )
    earliest = slots.withColumn("place", slot_rank).filter(
        col("place") <= len(_ORDINALS)
    )
    counts = slots.groupBy("doctor_id", "day").count()
    calendar = (
        slots.groupBy("doctor_id")
        .agg(
            F.min("slot.slot_date").alias("start"), F.max("slot.slot_date").alias("end")
        )
        .select(
            "doctor_id",
            explode_date_range("start", "end").alias("day"),
            lit(True).alias("asks"),
        )
    )

    desc_window = Window.partitionBy("doctor_id").orderBy(desc("day"), "asks", "slot")
    preceding_rows = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    timeline = union_by_name([earliest, counts, calendar]).withColumn(
        "contender", col("slot")
    )
    for ordinal in _ORDINALS:
        # The later of the candidate and this rank's running minimum is the next rank's candidate.
        next_candidate = when(
            col("contender") != col(ordinal), greatest("contender", ordinal)
        )
        timeline = timeline.withColumn(ordinal, F.min("contender").over(preceding_rows))
        timeline = timeline.withColumn("contender", next_candidate)

    def build_slot_cols(ordinal: str) -> tuple[Column, Column]:
        days = datediff(f"{ordinal}.slot_date", "as_of_date")
        return col(f"{ordinal}.slot_id").alias(f"{ordinal}_slot_id"), days.alias(
            f"days_to_{ordinal}"
        )

    return (
        timeline.withColumn(
            "open_slots", coalesce(F.sum("count").over(preceding_rows), lit(0))
        )
        .filter("asks")
        .withColumnRenamed("day", "as_of_date")
        .select(
            "doctor_id",
            "as_of_date",
            "open_slots",
            *build_slot_cols("first"),
            *build_slot_cols("third"),
        )
    )


def run_next_open_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to each doctor's first and third open slot, as of each day."""
    return next_open_slots(read_tables(spark, data_dir))
