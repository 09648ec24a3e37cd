"""The clean layer: one standardized row per booking, enriched with its visit details."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import first, isnotnull, isnull, when

from slotwise.functions import bookings as rules
from slotwise.functions.dates import time_block
from slotwise.functions.text import is_blank
from slotwise.operators.dedup import deduplicate_by_priority
from slotwise.operators.skew import fits_broadcast, partition_by_rows
from slotwise.schema import BOOKING_KEY, BOOKING_VALUES, FEED, Tables
from slotwise.sources.inputs import read_table, read_tables
from slotwise.sources.views import publish_view

# Columns derived from a booking joined to its slot.
OUTCOME_COLUMNS = (
    "expected_fee",
    "booking_lead_days",
    "wait_time_days",
    *rules.OUTCOME_FLAGS,
    "revenue_lost",
)

# Clean layer columns. Downstream consumers depend on this order.
CLEAN_COLUMNS = (
    "appointment_id",
    "slot_id",
    "patient_id",
    "patient_type",
    "age_group",
    "patient_city",
    "doctor_id",
    "doctor_name",
    "clinic_id",
    "clinic_name",
    "clinic_city",
    "specialty_id",
    "specialty_name",
    "booked_at",
    "slot_start",
    "slot_end",
    "slot_date",
    "slot_hour",
    "weekday_name",
    "time_block",
    "appointment_status",
    "cancellation_reason",
    "payment_status",
    "source_channel",
    *OUTCOME_COLUMNS,
)


def dedup_appointments(
    feed: DataFrame,
    scope: Sequence[str] = (),
    carry: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate bookings, preferring rows with a fee, then rows with a payment status.

    Values are left unchanged. ``carry`` lists extra columns to keep from the selected row; they are
    also the final tie-breakers. ``aggregates`` cover all rows of a booking, in the same pass.
    """
    missing_value_flags = [isnull("expected_fee"), is_blank("payment_status")]
    # Put slot_id first so a later join to the slots can reuse the deduplication sort.
    dedup_key = list(dict.fromkeys([*scope, "slot_id", *BOOKING_KEY]))
    deduplicated = deduplicate_by_priority(
        feed, dedup_key, [*BOOKING_VALUES, *carry], missing_value_flags, **aggregates
    )
    return deduplicated.selectExpr(*scope, *FEED.columns, *carry, *aggregates)


def standardize_text_columns(bookings: DataFrame) -> DataFrame:
    """Normalize the four free-text columns to their canonical form."""
    cleaners = {
        "appointment_status": rules.standardize_status,
        "cancellation_reason": rules.clean_cancellation_reason,
        "payment_status": rules.clean_payment_status,
        "source_channel": rules.standardize_channel,
    }
    return bookings.withColumns(
        {column: cleaner(column) for column, cleaner in cleaners.items()}
    )


def standardize_bookings(feed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate bookings on their raw values, then standardize them. Orphan rows are kept."""
    return standardize_text_columns(dedup_appointments(feed, scope))


def join_patient_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Join patient details, dropping rows with no matching patient."""
    join_key = tables.key("patient_id")
    detail_columns = ("patient_type", "age_group", "city AS patient_city")
    return df.join(tables.patients.selectExpr(*join_key, *detail_columns), join_key)


def join_doctor_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Join doctor details, dropping rows with no matching doctor."""
    return df.join(_select_doctor_details(tables), tables.key("doctor_id"))


def _select_doctor_details(tables: Tables) -> DataFrame:
    return tables.doctors.select(
        *tables.key("doctor_id"), "doctor_name", "employment_type"
    )


def join_service_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Join specialty and clinic details, keeping only rows that match both."""
    specialty_key = tables.key("specialty_id")
    clinic_key = tables.key("clinic_id")
    specialties = tables.specialties.select(
        *specialty_key, "specialty_name", "standard_fee"
    )
    clinics = tables.clinics.selectExpr(
        *clinic_key, "clinic_name", "city AS clinic_city"
    )
    return df.join(specialties, specialty_key).join(clinics, clinic_key)


def get_valid_slots(tables: Tables) -> DataFrame:
    """Return the slots whose doctor, specialty and clinic all exist, with their details."""
    return join_service_details(join_doctor_details(tables.slots, tables), tables)


def with_outcomes(df: DataFrame) -> DataFrame:
    """Derive ``OUTCOME_COLUMNS`` from a booking and its slot; all are null without a booking."""
    fee = rules.impute_fee("expected_fee", "standard_fee")
    lead_days = rules.lead_days("slot_date", "booked_at")
    return df.withColumns(
        {
            "expected_fee": when(isnotnull("appointment_id"), fee),
            "booking_lead_days": lead_days,
            "wait_time_days": lead_days,
            **rules.outcome_flags("appointment_status"),
            "revenue_lost": rules.revenue_lost("appointment_status", fee),
        }
    )


def get_known_patient_bookings(tables: Tables) -> DataFrame:
    """Return the deduplicated, standardized bookings of known patients.

    Duplicates share a slot, so one shuffle by slot covers both deduplication and later per-slot
    operations. Only a hot slot (key skew) requires shuffling by the full booking key instead.
    """
    feed = tables.appointments_raw
    scope = tables.scope
    if tables.has_hot_slot:
        return join_patient_details(standardize_bookings(feed, scope), tables)
    matched = join_patient_details(feed, tables)
    partitioned = partition_by_rows(matched, tables.key("slot_id"), feed, tables.slots)
    patient_aggregates = {
        name: first(name) for name in ("patient_type", "age_group", "patient_city")
    }
    return standardize_text_columns(
        dedup_appointments(partitioned, scope, **patient_aggregates)
    )


def with_visit_details(df: DataFrame, tables: Tables) -> DataFrame:
    """Add service details, outcome columns and the time block to joined slot and booking rows."""
    enriched = with_outcomes(join_service_details(df, tables))
    return enriched.withColumn("time_block", time_block("slot_hour"))


def join_slots(
    tables: Tables, join_bookings: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join valid slots to bookings using ``join_bookings`` and add the visit details.

    Both sides are large but compress so well that Spark may broadcast one, hence the merge hint.
    Clinics and specialties are joined last to keep their names out of the shuffle. So are doctors,
    unless that table is too large to broadcast and needs its own shuffle.
    """
    if fits_broadcast(_select_doctor_details(tables)):
        joined = join_doctor_details(join_bookings(tables.slots.hint("merge")), tables)
    else:
        joined = join_bookings(join_doctor_details(tables.slots, tables).hint("merge"))
    return with_visit_details(joined, tables)


def join_bookings_to_slots(tables: Tables, bookings: DataFrame) -> DataFrame:
    """Inner join standardized bookings to valid slots and add the visit details."""
    return join_slots(tables, lambda slots: slots.join(bookings, tables.key("slot_id")))


def appointments_clean(tables: Tables, visits: DataFrame | None = None) -> DataFrame:
    """Return one row per booking whose slot, patient, doctor, clinic and specialty all exist.

    Doctor, clinic and specialty come from the slot, whose stored date, hour and weekday are used
    as is. Pass a materialized ``build_slot_visits`` result as ``visits`` to skip the joins.
    """
    if visits is None:
        appointments = join_bookings_to_slots(
            tables, get_known_patient_bookings(tables)
        )
    else:
        appointments = visits.filter("patient_id IS NOT NULL")
    return appointments.selectExpr(*tables.scope, *CLEAN_COLUMNS)


def read_clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer from the input tables in ``data_dir``."""
    return appointments_clean(read_tables(spark, data_dir))


def run_dedup_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the most complete row for each booking."""
    return dedup_appointments(read_table(spark, data_dir, FEED))


def run_standardize_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking, with canonical status, channel, payment and reason."""
    return standardize_bookings(read_table(spark, data_dir, FEED))


def run_appointments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean appointment layer and publish it as v_appointments_clean."""
    return publish_view("appointments_clean", read_clean_appointments(spark, data_dir))
