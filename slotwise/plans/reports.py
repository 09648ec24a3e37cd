"""Business reports on missed appointments by location, time and revenue impact.

Unpartitioned windows here run only on small inputs (month, specialty or clinic aggregates, or the
top N rows), never on booking-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lag,
)

from slotwise.functions.arithmetic import MONEY_TYPE, ratio
from slotwise.functions.bookings import is_long_lead, is_missed
from slotwise.functions.dates import truncate_to_month
from slotwise.plans import kpis
from slotwise.plans.cleaning import (
    get_known_patient_bookings,
    join_bookings_to_slots,
    read_clean_appointments,
)
from slotwise.plans.fact import read_slot_fact
from slotwise.plans.measures import (
    report,
    build_rollup_aggregates,
    summarize,
    aggregate_totals,
)
from slotwise.schema import Tables
from slotwise.sources.inputs import read_tables

# Grouping is by name, so clinics that share a name are reported together.
_SPECIALTY_CLINIC_COLUMNS = ("specialty_name", "clinic_name")
_NO_SHOW_MEASURES = ("appointments", "no_show_appointments", "no_show_rate")


def no_show_ranking(clean: DataFrame, min_appointments: int = 80) -> DataFrame:
    """Rank specialty and clinic pairs with at least ``min_appointments`` by rounded no-show rate."""
    summary_df = summarize(clean, _SPECIALTY_CLINIC_COLUMNS, _NO_SHOW_MEASURES).filter(
        col("appointments") >= min_appointments
    )
    ranked_df = _rank_descending(summary_df, "no_show_rate", "no_show_rank")
    return ranked_df.orderBy(
        "no_show_rank", desc("appointments"), *_SPECIALTY_CLINIC_COLUMNS
    )


def leakage_ranking(clean: DataFrame) -> DataFrame:
    """Rank all specialty and clinic pairs by revenue lost to no-shows and late cancellations."""
    summary_df = summarize(
        clean, _SPECIALTY_CLINIC_COLUMNS, ["appointments", "revenue_leakage"]
    )
    ranked_df = _rank_descending(summary_df, "revenue_leakage", "leakage_rank")
    return ranked_df.orderBy("leakage_rank", *_SPECIALTY_CLINIC_COLUMNS)


def no_show_by_time(clean: DataFrame, min_appointments: int = 100) -> DataFrame:
    """Compute no-show rates by weekday and time block, highest first.

    Groups below ``min_appointments`` are excluded as too small for a reliable rate.
    """
    group_keys = ("weekday_name", "time_block")
    return (
        summarize(clean, group_keys, _NO_SHOW_MEASURES)
        .filter(col("appointments") >= min_appointments)
        .orderBy(desc("no_show_rate"), desc("appointments"), *group_keys)
    )


def low_utilization_doctors(
    fact: DataFrame, min_available: int = kpis.MIN_SCHEDULE_SLOTS, top: int = 12
) -> DataFrame:
    """Return the ``top`` schedules with the lowest utilization, with their dense rank.

    Ties are ordered by available slots, descending. Ranking after the limit still gives the global
    rank, because every lower rate is also within the limit.
    """
    measures = ("available_slots", "booked_slots", "unused_slots", "utilization_rate")
    sort_keys = ["utilization_rate", desc("available_slots"), *kpis.SCHEDULE_COLUMNS]
    least_utilized_df = (
        kpis.doctor_utilization(fact, min_available, measures)
        .orderBy(sort_keys)
        .limit(top)
    )
    rank = dense_rank().over(Window.orderBy("utilization_rate"))
    return least_utilized_df.withColumn("low_utilization_rank", rank).orderBy(sort_keys)


def waiting_time_ranking(specialty_kpis_df: DataFrame) -> DataFrame:
    """Rank ``specialty_performance`` rows by average wait time, descending with nulls last."""
    wait_times_df = specialty_kpis_df.select(
        "specialty_name",
        "total_appointments",
        "avg_wait_time_days",
        "avg_booking_lead_days",
    )
    ranked_df = _rank_descending(
        wait_times_df, "avg_wait_time_days", "waiting_time_rank"
    )
    return ranked_df.orderBy("waiting_time_rank", "specialty_name")


def monthly_trend(monthly_df: DataFrame) -> DataFrame:
    """Compare each ``monthly_kpis`` row's no-show rate and revenue leakage with the previous row."""
    month_window = Window.orderBy("month_start")
    prior_rate = lag("no_show_rate").over(month_window)
    rate_change = (col("no_show_rate") - prior_rate).cast("decimal(18,4)")
    return monthly_df.select(
        "month_start",
        "total_appointments",
        "no_show_rate",
        "revenue_leakage",
        prior_rate.alias("prior_month_no_show_rate"),
        rate_change.alias("no_show_rate_point_change"),
        lag("revenue_leakage").over(month_window).alias("prior_month_revenue_leakage"),
        "revenue_leakage_mom_change",
    ).orderBy("month_start")


def no_show_by_patient_type_and_lead(clean: DataFrame) -> DataFrame:
    """Aggregate no-shows and revenue leakage by patient type and lead time category."""
    bookings_df = clean.withColumn("long_lead", is_long_lead())
    return summarize(
        bookings_df,
        ["patient_type", "long_lead"],
        [*_NO_SHOW_MEASURES, "revenue_leakage"],
    )


def channel_performance(clean: DataFrame) -> DataFrame:
    """Compute volume, distinct patients, outcomes and leakage by visit month and booking channel."""
    group_keys = ("month_start", "source_channel")
    measures = ("no_show_rate", "cancellation_rate", "revenue_leakage")
    bookings_df = clean.withColumn("month_start", truncate_to_month("slot_date"))
    channel_totals_df = (
        aggregate_totals(bookings_df, [*group_keys, "patient_id"], measures)
        .groupBy(*group_keys)
        .agg(count("*").alias("distinct_patients"), *build_rollup_aggregates(measures))
    )
    share = ratio("appointments", "sum(appointments) OVER (PARTITION BY month_start)")
    output_columns = (*group_keys, "appointments", "distinct_patients", "channel_share")
    return report(
        channel_totals_df.withColumn("channel_share", share), output_columns, measures
    )


def lost_booking_breakdown(tables: Tables) -> DataFrame:
    """Aggregate missed bookings by status, reason and payment status, with leakage on imputed fees."""
    missed_df = get_known_patient_bookings(tables).filter(is_missed())
    flagged_df = missed_df.withColumn("fee_imputed", isnull("expected_fee"))
    return (
        join_bookings_to_slots(tables, flagged_df)
        .groupBy("appointment_status", "cancellation_reason", "payment_status")
        .agg(
            count("*").alias("appointments"),
            F.sum("expected_fee").alias("expected_revenue"),
            F.sum("revenue_lost").alias("revenue_leakage"),
            count_if("fee_imputed").alias("imputed_appointments"),
            expr("sum(if(fee_imputed, revenue_lost, 0))")
            .cast(MONEY_TYPE)
            .alias("imputed_leakage"),
        )
    )


def _rank_descending(df: DataFrame, sort_column: str, rank_column: str) -> DataFrame:
    return df.withColumn(
        rank_column, F.rank().over(Window.orderBy(desc_nulls_last(sort_column)))
    )


def run_no_show_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialty and clinic pairs by no-show rate."""
    return no_show_ranking(read_clean_appointments(spark, data_dir))


def run_leakage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialty and clinic pairs by revenue leakage."""
    return leakage_ranking(read_clean_appointments(spark, data_dir))


def run_no_show_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute no-show rates by weekday and time block, highest first."""
    return no_show_by_time(read_clean_appointments(spark, data_dir))


def run_low_utilization_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 schedules with the lowest utilization."""
    return low_utilization_doctors(read_slot_fact(spark, data_dir))


def run_waiting_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties by average wait time from booking to visit."""
    return waiting_time_ranking(
        kpis.specialty_performance(read_slot_fact(spark, data_dir))
    )


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month changes in no-show rate and revenue leakage."""
    return monthly_trend(kpis.monthly_kpis(read_slot_fact(spark, data_dir)))


def run_no_show_by_patient_type_and_lead(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare no-show rates by patient type and lead time category."""
    return no_show_by_patient_type_and_lead(read_clean_appointments(spark, data_dir))


def run_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs for each booking channel."""
    return channel_performance(read_clean_appointments(spark, data_dir))


def run_lost_booking_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate no-shows and cancellations by reason and payment status."""
    return lost_booking_breakdown(read_tables(spark, data_dir))
