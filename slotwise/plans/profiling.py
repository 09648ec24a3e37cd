"""Data profiling of the raw tables before cleaning. Duplicate and orphaned rows are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    count,
    desc,
    expr,
    getbit,
    isnull,
    lit,
    to_date,
    when,
)

from slotwise.functions.bookings import (
    STATUS_SYNONYMS,
    UNKNOWN,
    standardize_status,
    normalize_status_token,
)
from slotwise.functions.dates import truncate_to_month
from slotwise.functions.text import fold, is_blank
from slotwise.operators.unions import union_by_name
from slotwise.plans.cleaning import dedup_appointments, standardize_text_columns
from slotwise.schema import BOOKING_KEY, CLINICS, FEED, PATIENTS, SLOTS, TABLES, Tables
from slotwise.sources.inputs import read_table, read_tables


def table_row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each of the six tables."""
    count_dfs = (
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in TABLES
    )
    return union_by_name(count_dfs)


def slot_date_range(slots: DataFrame) -> DataFrame:
    """Return the earliest and latest stored slot dates and the slot count."""
    return slots.agg(
        F.min("slot_date").alias("first_slot_date"),
        F.max("slot_date").alias("last_slot_date"),
        count("*").alias("slots"),
    )


def booking_date_range(feed: DataFrame) -> DataFrame:
    """Return the earliest and latest booking dates and the feed row count."""
    return feed.agg(
        to_date(F.min("booked_at")).alias("first_booking_date"),
        to_date(F.max("booked_at")).alias("last_booking_date"),
        count("*").alias("raw_appointment_rows"),
    )


def compute_value_distribution(
    rows: DataFrame, column: str, case_sensitive: bool = False
) -> DataFrame:
    """Count the occurrences of each value in a text column, most frequent first.

    Unless ``case_sensitive``, values that differ only in case or accents are grouped under their
    minimum value. Exact values are counted first, so each distinct value is normalized only once.
    """
    counts_df = rows.groupBy(column).agg(count("*").alias("rows"))
    if not case_sensitive:
        normalized_groups = counts_df.groupBy(fold(column).alias("folded"))
        counts_df = normalized_groups.agg(
            F.min(column).alias(column), F.sum("rows").alias("rows")
        )
    return counts_df.select(column, "rows").orderBy(desc("rows"), column)


def status_normalization_preview(status_counts_df: DataFrame) -> DataFrame:
    """Add the token used for synonym matching to status counts from ``compute_value_distribution``."""
    token = normalize_status_token("appointment_status").alias("normalized_candidate")
    preview_df = status_counts_df.select("appointment_status", token, "rows")
    return preview_df.orderBy(desc("rows"), "appointment_status")


def build_missing_value_conditions() -> dict[str, Column]:
    """Build a missing-value predicate for each optional feed column: blank text or a null fee."""
    return {
        "missing_status": is_blank("appointment_status"),
        "missing_cancellation_reason": is_blank("cancellation_reason"),
        "missing_payment_status": is_blank("payment_status"),
        "missing_expected_fee": isnull("expected_fee"),
        "missing_source_channel": is_blank("source_channel"),
    }


def missing_values(feed: DataFrame) -> DataFrame:
    """Count missing values in each optional feed column. Counts are null for an empty feed."""
    conditions = build_missing_value_conditions().items()
    return feed.agg(
        *(F.sum(is_missing.cast("int")).alias(name) for name, is_missing in conditions)
    )


def duplicate_candidates(feed: DataFrame) -> DataFrame:
    """Return the duplicated booking keys in the feed, highest row count first."""
    return (
        feed.groupBy(*BOOKING_KEY)
        .agg(count("*").alias("duplicate_rows"))
        .filter("duplicate_rows > 1")
        .orderBy(desc("duplicate_rows"), *BOOKING_KEY)
    )


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Return bookings whose duplicates conflict on status or fee, with the values deduplication keeps."""
    statuses = sorted([*STATUS_SYNONYMS, UNKNOWN])
    status_position = array_position(
        lit(statuses), standardize_status("appointment_status")
    )
    deduped_df = dedup_appointments(
        feed.withColumn("outcome", status_position.cast("int") - 1),
        copies=count("*"),
        outcome_bits=expr("bit_or(shiftleft(1, outcome))"),
        min_fee=F.min("expected_fee"),
        max_fee=F.max("expected_fee"),
    )
    observed_statuses = F.filter(
        lit(statuses), lambda _, index: getbit("outcome_bits", index) == 1
    )
    return deduped_df.filter("bit_count(outcome_bits) > 1 OR min_fee < max_fee").select(
        *BOOKING_KEY,
        "copies",
        array_join(observed_statuses, ",").alias("statuses"),
        "min_fee",
        "max_fee",
        standardize_status("appointment_status").alias("kept_status"),
        col("expected_fee").alias("kept_fee"),
    )


def clinic_slot_profile(
    clinics: DataFrame, slots: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count slots and raw bookings by clinic name. A booked slot counts once per feed row."""
    feed_counts_df = feed.groupBy("slot_id").agg(count("*").alias("feed_rows"))
    return (
        slots.join(feed_counts_df.hint("merge"), "slot_id", "left")
        .join(clinics, "clinic_id")
        .withColumn("weight", expr("coalesce(feed_rows, 1)"))
        .groupBy("clinic_name")
        .agg(
            F.sum("weight").alias("total_slots"),
            expr("sum(if(is_available = 1, weight, 0))").alias("available_slots"),
            expr("coalesce(sum(feed_rows), 0)").alias("raw_booked_rows"),
        )
        .orderBy(desc("available_slots"), "clinic_name")
    )


def mark_missing(rows: DataFrame, parents: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` that flags rows whose ``key`` has no match in ``parents``."""
    joined_df = rows.join(parents.selectExpr(key, "true AS _found"), key, "left")
    return joined_df.withColumn(name, isnull("_found")).drop("_found")


def orphan_appointments(
    feed: DataFrame, slots: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count orphaned feed rows per foreign key (slot, patient). Counts are null for an empty feed."""

    def count_orphans_per_key(parents: DataFrame, key: str, name: str) -> DataFrame:
        key_counts_df = mark_missing(
            feed.groupBy(key).count(), parents.hint("merge"), key, "missing"
        )
        return key_counts_df.selectExpr(f"if(missing, count, 0) AS {name}")

    orphan_counts_df = count_orphans_per_key(
        slots, "slot_id", "appointments_without_slot"
    ).unionByName(
        count_orphans_per_key(patients, "patient_id", "appointments_without_patient"),
        allowMissingColumns=True,
    )
    return orphan_counts_df.agg(
        *(F.sum(name).alias(name) for name in orphan_counts_df.columns)
    )


def feed_reconciliation(tables: Tables) -> DataFrame:
    """Break down each booking month's feed rows into duplicates, dropped orphans and clean rows."""
    slots = tables.slots
    for foreign_key in SLOTS.foreign_keys:
        slots = mark_missing(
            slots, tables[foreign_key.parent], foreign_key.column, foreign_key.name
        )
    missing_dimension_sql = " OR ".join(
        foreign_key.name for foreign_key in SLOTS.foreign_keys
    )
    slots = slots.selectExpr("slot_id", f"{missing_dimension_sql} AS no_dimension")

    bookings_df = standardize_text_columns(
        dedup_appointments(tables.appointments_raw, copies=count("*"))
    )
    category = (
        when(isnull("no_dimension"), "without_slot")
        .when(col("no_patient"), "without_patient")
        .when(col("no_dimension"), "without_dimension")
        .otherwise("clean_rows")
    )
    categories = ("without_slot", "without_patient", "without_dimension", "clean_rows")
    count_conditions = {
        **{name: f"fate = '{name}'" for name in categories},
        "imputed_fees": "fate = 'clean_rows' AND expected_fee IS NULL",
        "unknown_statuses": f"fate = 'clean_rows' AND appointment_status = '{UNKNOWN}'",
        "unknown_channels": f"fate = 'clean_rows' AND source_channel = '{UNKNOWN}'",
    }
    return (
        mark_missing(bookings_df, tables.patients, "patient_id", "no_patient")
        .join(slots.hint("merge"), "slot_id", "left")
        .withColumn("fate", category)
        .groupBy(truncate_to_month(to_date("booked_at")).alias("booking_month"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            expr("sum(copies - 1)").alias("surplus_rows"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six tables."""
    return table_row_counts(read_tables(spark, data_dir))


def run_slot_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the slots table."""
    return slot_date_range(read_table(spark, data_dir, SLOTS))


def run_booking_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking date range of the feed."""
    return booking_date_range(read_table(spark, data_dir, FEED))


def run_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw status, ignoring case and accents."""
    return compute_value_distribution(
        read_table(spark, data_dir, FEED), "appointment_status"
    )


def run_channel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw booking channel, ignoring case and accents."""
    return compute_value_distribution(
        read_table(spark, data_dir, FEED), "source_channel"
    )


def run_status_normalization_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw status with its normalized token, to help identify new synonyms."""
    return status_normalization_preview(run_status_distribution(spark, data_dir))


def run_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the feed's optional columns."""
    return missing_values(read_table(spark, data_dir, FEED))


def run_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that appear more than once in the feed."""
    return duplicate_candidates(read_table(spark, data_dir, FEED))


def run_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated bookings where the choice of record to keep affects the measures."""
    return duplicate_conflicts(read_table(spark, data_dir, FEED))


def run_clinic_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare slot capacity with raw bookings by clinic name."""
    return clinic_slot_profile(
        *(read_table(spark, data_dir, t) for t in (CLINICS, SLOTS, FEED))
    )


def run_orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that reference a missing slot or patient."""
    return orphan_appointments(
        *(read_table(spark, data_dir, t) for t in (FEED, SLOTS, PATIENTS))
    )


def run_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw feed and the clean layer."""
    return feed_reconciliation(read_tables(spark, data_dir))
