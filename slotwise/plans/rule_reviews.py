"""Audit reports showing the inputs, outputs and row counts of each row-level rule.

Data stewards use these to check the effect of a rule before relying on it or changing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotwise.functions import bookings as rules
from slotwise.functions.dates import truncate_to_month, time_block
from slotwise.plans.cleaning import (
    get_known_patient_bookings,
    join_bookings_to_slots,
    read_clean_appointments,
)
from slotwise.plans.fact import aggregate_slot_occupancy
from slotwise.plans.measures import summarize
from slotwise.schema import FEED, SLOTS, Tables
from slotwise.sources.inputs import read_table, read_tables


def build_value_mapping(
    feed: DataFrame, column: str, rule: Callable[[str], Column], raw_alias: str
) -> DataFrame:
    """Return each distinct raw value, as ``raw_alias``, with its ``rule`` output and row count."""
    value_counts_df = feed.groupBy(col(column).alias(raw_alias)).agg(
        count("*").alias("feed_rows")
    )
    return value_counts_df.select(raw_alias, rule(raw_alias).alias(column), "feed_rows")


def imputed_fees(tables: Tables) -> DataFrame:
    """Count appointments with a missing fee and sum their leakage, by specialty and imputed fee."""
    missing_fee_df = get_known_patient_bookings(tables).filter("expected_fee IS NULL")
    return summarize(
        join_bookings_to_slots(tables, missing_fee_df),
        ["specialty_id", "specialty_name", "expected_fee"],
        ["appointments", "revenue_leakage"],
    )


def aggregate_losses_by_outcome(clean: DataFrame) -> DataFrame:
    """Aggregate appointment count, expected revenue and revenue leakage by status."""
    return clean.groupBy("appointment_status").agg(
        count("*").alias("appointments"),
        F.sum("expected_fee").alias("expected_revenue"),
        F.sum("revenue_lost").alias("revenue_leakage"),
    )


def _count_slots(slots: DataFrame, *group_keys: Column | str) -> DataFrame:
    return slots.groupBy(*group_keys).agg(count("*").alias("slots"))


def run_standardize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw status with its canonical value."""
    feed = read_table(spark, data_dir, FEED)
    return build_value_mapping(
        feed, "appointment_status", rules.standardize_status, "raw_status"
    )


def run_standardize_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw booking channel with its canonical value."""
    feed = read_table(spark, data_dir, FEED)
    return build_value_mapping(
        feed, "source_channel", rules.standardize_channel, "raw_channel"
    )


def run_clean_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw cancellation reason with its cleaned value."""
    feed = read_table(spark, data_dir, FEED)
    return build_value_mapping(
        feed, "cancellation_reason", rules.clean_cancellation_reason, "raw_reason"
    )


def run_clean_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw payment status with its cleaned value."""
    feed = read_table(spark, data_dir, FEED)
    return build_value_mapping(
        feed, "payment_status", rules.clean_payment_status, "raw_payment_status"
    )


def run_impute_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing fees imputed from each specialty's standard fee."""
    return imputed_fees(read_tables(spark, data_dir))


def run_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute appointment count and no-show rate by booking lead time in days."""
    measures = ("appointments", "no_show_rate")
    return summarize(
        read_clean_appointments(spark, data_dir), ["booking_lead_days"], measures
    )


def run_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by status and its derived outcome flags."""
    group_keys = ("appointment_status", *rules.OUTCOME_FLAGS)
    return summarize(
        read_clean_appointments(spark, data_dir), group_keys, ["appointments"]
    )


def run_revenue_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected revenue and revenue leakage by appointment status."""
    return aggregate_losses_by_outcome(read_clean_appointments(spark, data_dir))


def run_time_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each start hour with its time block and slot count."""
    slots = read_table(spark, data_dir, SLOTS)
    return _count_slots(slots, "slot_hour", time_block("slot_hour").alias("time_block"))


def run_month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each slot date with its reporting month and slot count."""
    slots = read_table(spark, data_dir, SLOTS)
    return _count_slots(
        slots, "slot_date", truncate_to_month("slot_date").alias("month_start")
    )


def run_occupancy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slots by availability and occupancy, which reveals blocked slots that were booked."""
    slots = aggregate_slot_occupancy(read_tables(spark, data_dir))
    return _count_slots(slots, "is_available", "is_booked", "is_unused")
