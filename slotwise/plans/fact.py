"""The capacity fact table, covering both booked and unbooked slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.bookings import occupancy_flags, outcome_flags
from slotwise.functions.dates import truncate_to_month, time_block
from slotwise.operators.joins import left_join_skewed
from slotwise.plans.cleaning import (
    OUTCOME_COLUMNS,
    join_slots,
    get_known_patient_bookings,
    get_valid_slots,
)
from slotwise.schema import BOOKING_KEY, Tables
from slotwise.sources.inputs import read_tables
from slotwise.sources.views import publish_view

# Fact table columns. Downstream consumers depend on this order.
FACT_COLUMNS = (
    "slot_id",
    "slot_date",
    "month_start",
    "slot_hour",
    "weekday_name",
    "time_block",
    "is_available",
    "clinic_id",
    "clinic_name",
    "clinic_city",
    "specialty_id",
    "specialty_name",
    "standard_fee",
    "doctor_id",
    "doctor_name",
    "employment_type",
    "appointment_id",
    "patient_id",
    "patient_type",
    "appointment_status",
    *OUTCOME_COLUMNS,
    "is_booked",
    "is_unused",
)


def build_slot_visits(tables: Tables, bookings: DataFrame) -> DataFrame:
    """Left join valid slots to standardized ``bookings`` and add the visit details.

    Both the clean layer and the fact table can be selected from this result.
    """
    join_key = tables.key("slot_id")
    if tables.has_hot_slot:
        return join_slots(
            tables, lambda slots: left_join_skewed(slots, bookings, join_key)
        )
    return join_slots(tables, lambda slots: slots.join(bookings, join_key, "left"))


def slot_fact(
    tables: Tables, clean: DataFrame | None = None, visits: DataFrame | None = None
) -> DataFrame:
    """Build the fact table with one row per valid slot and appointment.

    An unbooked slot has one row with null appointment columns, and a cancelled and rebooked slot
    counts twice in every measure. Pass existing clean bookings as ``clean`` to avoid cleaning the
    feed again, or a materialized ``build_slot_visits`` result as ``visits`` to also skip the joins.
    """
    if visits is None:
        bookings = (
            get_known_patient_bookings(tables) if clean is None else clean
        ).select(
            *tables.scope,
            *BOOKING_KEY,
            "patient_type",
            "appointment_status",
            "expected_fee",
        )
        visits = build_slot_visits(tables, bookings)
    return with_occupancy(visits).selectExpr(*tables.scope, *FACT_COLUMNS)


def aggregate_slot_occupancy(tables: Tables, **aggregates: Column) -> DataFrame:
    """Return one row per valid slot, with its occupancy flags and booking ``aggregates``.

    The aggregates may use the canonical status and the outcome flags; they are null for a slot
    without bookings. Bookings are pre-aggregated to one row per slot, so hot slots don't skew the join.
    """
    join_key = tables.key("slot_id")
    aggregates = {"appointment_id": F.min("appointment_id"), **aggregates}
    booking_summary = (
        get_known_patient_bookings(tables)
        .withColumns(outcome_flags("appointment_status"))
        .groupBy(join_key)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    slots = with_occupancy(
        get_valid_slots(tables).hint("merge").join(booking_summary, join_key, "left")
    )
    return slots.withColumn("time_block", time_block("slot_hour")).drop(
        "appointment_id"
    )


def with_occupancy(df: DataFrame) -> DataFrame:
    """Add the reporting month and the occupancy flags to slots that may have an appointment."""
    flags = occupancy_flags("appointment_id", "is_available")
    return df.withColumns({"month_start": truncate_to_month("slot_date"), **flags})


def read_slot_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capacity fact table from the input tables in ``data_dir``."""
    return slot_fact(read_tables(spark, data_dir))


def run_slot_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of slots and their appointments and publish it as v_slot_fact."""
    return publish_view("slot_fact", read_slot_fact(spark, data_dir))
