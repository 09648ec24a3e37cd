"""Patient attendance history, cohort retention and no-show risk.

A shared front-desk account can hold a large share of all bookings, which skews ``patient_id``.
Windows partitioned by patient therefore run only on data pre-aggregated to one row per patient and
day or month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    to_date,
    try_divide,
)

from slotwise.functions.arithmetic import ratio
from slotwise.functions.bookings import is_first_time, is_long_lead
from slotwise.functions.dates import truncate_to_month, calendar_months_between
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.plans.measures import build_rollup_aggregates, aggregate_totals
from slotwise.schema import BOOKING_KEY
from slotwise.sources.scratch import stage


def patient_attendance_history(clean: DataFrame) -> DataFrame:
    """Return each booking with the patient's point-in-time attendance history.

    Only visits before the booking date count. For a booking entered after its visit, the visit date
    is the cutoff instead.
    """
    bookings_df = stage(
        clean.selectExpr(
            *BOOKING_KEY,
            "least(date(booked_at), slot_date) AS cutoff",
            "slot_date",
            "is_no_show",
            "is_cancelled",
            "is_attended",
        )
    )
    daily_df = (
        bookings_df.selectExpr(
            "*", "stack(2, slot_date, 1, cutoff, 0) AS (day, is_visit)"
        )
        .groupBy("patient_id", "day")
        .agg(
            F.sum("is_visit").alias("appointments"),
            expr("sum(is_visit * is_no_show)").alias("no_shows"),
            expr("sum(is_visit * is_cancelled)").alias("cancellations"),
            expr("max(if(is_visit * is_attended = 1, day, NULL))").alias("attended_on"),
            expr("bool_or(is_visit = 0)").alias("is_cutoff"),
        )
    )
    prior_days_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_columns = {
        **{
            f"prior_{name}": coalesce(F.sum(name).over(prior_days_window), lit(0))
            for name in ("appointments", "no_shows", "cancellations")
        },
        "days_since_attended": datediff(
            "day", F.max("attended_on").over(prior_days_window)
        ),
    }
    history_df = (
        daily_df.withColumns(history_columns)
        .filter("is_cutoff")
        .withColumnRenamed("day", "cutoff")
    )
    return bookings_df.join(history_df.hint("merge"), ["patient_id", "cutoff"]).select(
        *BOOKING_KEY, *history_columns
    )


def patient_cohort_retention(clean: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first attended month and patient type."""
    cohort_keys = ("cohort_month", "patient_type")
    # Every patient is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy(*cohort_keys))
    return (
        clean.filter("is_attended = 1")
        .select(
            "patient_id", "patient_type", truncate_to_month("slot_date").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("patient_id"))
        )
        .groupBy(
            *cohort_keys,
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(count("*").alias("active_patients"))
        .withColumn("cohort_patients", cohort_size)
        .withColumn("retention_rate", ratio("active_patients", "cohort_patients"))
    )


def adjusted_no_show_rates(clean: DataFrame) -> DataFrame:
    """Compute each doctor's observed-to-expected no-show ratio, adjusted for case mix.

    A booking's expected no-show rate is the network-wide rate for its specialty, patient type and
    lead time category.
    """
    stratum_keys = ["specialty_id", "patient_type", "long_lead"]
    measures = ("appointments", "no_show_appointments")
    case_mix_df = aggregate_totals(
        clean.withColumn("long_lead", is_long_lead()),
        ["doctor_id", *stratum_keys],
        measures,
    )
    stratum_rate = expr("sum(no_show_appointments) / sum(appointments)")
    return (
        case_mix_df.join(
            case_mix_df.groupBy(stratum_keys).agg(stratum_rate.alias("rate")),
            stratum_keys,
        )
        .groupBy("doctor_id")
        .agg(
            *build_rollup_aggregates(measures),
            expr("sum(appointments * rate)").alias("expected_no_shows"),
        )
        .withColumn(
            "observed_to_expected",
            try_divide("no_show_appointments", "expected_no_shows"),
        )
    )


def confirmation_worklist(
    clean: DataFrame, run_date: date, min_appointments: int = 500
) -> DataFrame:
    """Return the bookings open on ``run_date`` that need confirmation, with their risk flags.

    A specialty is high-risk if it had at least ``min_appointments`` appointments before that date
    and a no-show rate above the network-wide rate.
    """
    # Compare rates by cross-multiplying, using a decimal type wide enough to stay exact.
    above_network_rate = """
        CAST(no_show_appointments AS decimal(18,0)) * sum(appointments) OVER ()
        > CAST(appointments AS decimal(18,0)) * sum(no_show_appointments) OVER ()
    """
    output_columns = (
        *BOOKING_KEY,
        "clinic_id",
        "specialty_id",
        "slot_date",
        "expected_fee",
    )
    risk_flags = {"first_time": is_first_time(), "long_lead": is_long_lead()}
    bookings_df = stage(
        clean.withColumns(risk_flags).selectExpr(
            *output_columns, *risk_flags, "is_no_show"
        )
    )
    history_df = bookings_df.filter(col("slot_date") < run_date)
    specialty_totals_df = aggregate_totals(
        history_df, ["specialty_id"], ["no_show_rate"]
    )
    specialty_risk_df = specialty_totals_df.selectExpr(
        "specialty_id",
        f"appointments >= {min_appointments} AND {above_network_rate} AS high_risk",
    )
    return (
        bookings_df.filter(
            (to_date("booked_at") < run_date) & (col("slot_date") >= run_date)
        )
        .join(specialty_risk_df, "specialty_id", "left")
        .selectExpr(
            *output_columns, "high_risk IS TRUE AS high_risk_specialty", *risk_flags
        )
        .filter("high_risk_specialty OR first_time OR long_lead")
    )


def run_patient_attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the patient's point-in-time attendance history."""
    return patient_attendance_history(read_clean_appointments(spark, data_dir))


def run_patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient retention by number of months since the first visit."""
    return patient_cohort_retention(read_clean_appointments(spark, data_dir))


def run_adjusted_no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected no-shows for each doctor."""
    return adjusted_no_show_rates(read_clean_appointments(spark, data_dir))


def run_confirmation_worklist(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 1)
) -> DataFrame:
    """Return the upcoming bookings that the front desk should confirm."""
    return confirmation_worklist(read_clean_appointments(spark, data_dir), as_of)
