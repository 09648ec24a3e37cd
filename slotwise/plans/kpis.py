"""Capacity, outcome, wait time and revenue KPIs aggregated from the slot fact table at each grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_date

from slotwise.functions.arithmetic import ratio
from slotwise.plans.fact import read_slot_fact
from slotwise.plans.measures import (
    report,
    build_rollup_aggregates,
    summarize,
    aggregate_totals,
    get_required_totals,
)
from slotwise.sources.views import publish_view

# Minimum number of available slots for a schedule's utilization rate to be meaningful.
MIN_SCHEDULE_SLOTS = 120

SPECIALTY_COLUMNS = ("specialty_id", "specialty_name")
CLINIC_COLUMNS = ("clinic_id", "clinic_name", "clinic_city")
# A schedule is keyed by doctor, specialty and clinic name, so same-named clinics are combined.
SCHEDULE_COLUMNS = ("doctor_id", "doctor_name", "clinic_name", "specialty_name")

_COUNT_MEASURES = (
    "total_slots",
    "available_slots",
    "booked_slots",
    "unused_slots",
    "total_appointments",
    "attended_appointments",
    "no_show_appointments",
    "cancelled_appointments",
    "late_cancelled_appointments",
)
_COMMON_MEASURES = (
    "utilization_rate",
    "avg_wait_time_days",
    "avg_booking_lead_days",
    "revenue_leakage",
)

PERFORMANCE_MEASURES = (*_COUNT_MEASURES, "no_show_rate", *_COMMON_MEASURES)
MONTHLY_MEASURES = (
    *_COUNT_MEASURES,
    "no_show_rate",
    "cancellation_rate",
    "late_cancellation_rate",
    *_COMMON_MEASURES,
)
OVERVIEW_MEASURES = (
    "total_appointments",
    "attended_appointments",
    "no_show_rate",
    "cancellation_rate",
    *_COMMON_MEASURES,
)
SCHEDULE_MEASURES = (
    "average_fee",
    "available_slots",
    "booked_slots",
    "utilization_rate",
)
DRILL_DOWN_MEASURES = (
    "available_slots",
    "booked_slots",
    "unused_slots",
    "no_show_appointments",
    "no_show_rate",
    "cancellation_rate",
    "utilization_rate",
    "avg_wait_time_days",
    "revenue_leakage",
)


def kpi_overview(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the top-level KPIs, as one network-wide row or one row per ``by`` group."""
    return summarize(fact, by, OVERVIEW_MEASURES)


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Compute the KPIs and the change in revenue leakage for each month that has slots."""
    return with_leakage_change(summarize(fact, ["month_start"], MONTHLY_MEASURES))


def with_leakage_change(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the relative change in revenue leakage from the previous month, skipping missing months."""
    prior_leakage = lag("revenue_leakage").over(
        Window.partitionBy(*by).orderBy("month_start")
    )
    mom_change = ratio("revenue_leakage - prior", "prior")
    lagged_df = monthly_df.withColumn("prior", prior_leakage)
    return lagged_df.withColumn("revenue_leakage_mom_change", mom_change).drop("prior")


def specialty_performance(fact: DataFrame) -> DataFrame:
    """Compute capacity, outcome, wait time and leakage KPIs for each specialty that has slots."""
    return summarize(fact, SPECIALTY_COLUMNS, PERFORMANCE_MEASURES)


def clinic_performance(fact: DataFrame) -> DataFrame:
    """Compute capacity, outcome, wait time and leakage KPIs for each clinic that has slots."""
    return summarize(fact, CLINIC_COLUMNS, PERFORMANCE_MEASURES)


def doctor_utilization(
    fact: DataFrame,
    min_available: int = MIN_SCHEDULE_SLOTS,
    measures: Sequence[str] = SCHEDULE_MEASURES,
) -> DataFrame:
    """Compute utilization for each schedule with at least ``min_available`` available slots."""
    return summarize(fact, SCHEDULE_COLUMNS, measures).filter(
        col("available_slots") >= min_available
    )


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Build a KPI cube over month, clinic and specialty. A null key marks a subtotal.

    The fact table is pre-aggregated to the finest grain, so the cube expands only aggregated rows.
    """
    group_keys = ("month_start", "clinic_id", "specialty_id")
    base_totals_df = aggregate_totals(fact, group_keys, DRILL_DOWN_MEASURES)
    cube_df = base_totals_df.cube(*group_keys).agg(
        *build_rollup_aggregates(DRILL_DOWN_MEASURES)
    )
    return report(cube_df, group_keys, DRILL_DOWN_MEASURES)


def rolling_clinic_kpis(fact: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute rolling KPIs for each clinic and date that has slots.

    The window covers ``window_days`` calendar days, up to and including that date.
    """
    group_keys = ("clinic_id", "slot_date")
    measures = (
        "available_slots",
        "booked_slots",
        "no_show_appointments",
        "no_show_rate",
        "utilization_rate",
        "revenue_leakage",
    )
    clinic_window = Window.partitionBy("clinic_id").orderBy(unix_date("slot_date"))
    rolling_window = clinic_window.rangeBetween(1 - window_days, Window.currentRow)
    rolling_totals = {
        total: F.sum(total).over(rolling_window)
        for total in get_required_totals(measures)
    }
    return report(
        aggregate_totals(fact, group_keys, measures).withColumns(rolling_totals),
        group_keys,
        measures,
    )


def doctor_monthly_trend(fact: DataFrame) -> DataFrame:
    """Compare each doctor's monthly KPIs, across clinics, with their previous month that has slots."""
    monthly_df = summarize(
        fact,
        ["doctor_id", "month_start"],
        [
            "available_slots",
            "booked_slots",
            "utilization_rate",
            "no_show_rate",
            "revenue_leakage",
        ],
    )
    doctor_window = Window.partitionBy("doctor_id").orderBy("month_start")
    rate = col("utilization_rate")
    trend_columns = {
        "prior_month": lag("month_start").over(doctor_window),
        "utilization_point_change": (rate - lag(rate).over(doctor_window)).cast(
            "decimal(18,4)"
        ),
    }
    return with_leakage_change(monthly_df.withColumns(trend_columns), by=["doctor_id"])


def run_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide KPIs as a single row."""
    return kpi_overview(read_slot_fact(spark, data_dir))


def run_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by month and publish them as v_monthly_kpis."""
    return publish_view("monthly_kpis", monthly_kpis(read_slot_fact(spark, data_dir)))


def run_specialty_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by specialty and publish them as v_specialty_performance."""
    return publish_view(
        "specialty_performance", specialty_performance(read_slot_fact(spark, data_dir))
    )


def run_clinic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures by clinic, published as v_clinic_performance."""
    return publish_view(
        "clinic_performance", clinic_performance(read_slot_fact(spark, data_dir))
    )


def run_doctor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute utilization for each schedule that meets the minimum number of available slots."""
    return doctor_utilization(read_slot_fact(spark, data_dir))


def run_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by month, clinic and specialty with all subtotals, for drill-down."""
    return kpi_cube(read_slot_fact(spark, data_dir))


def run_rolling_clinic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-week KPIs by clinic and date."""
    return rolling_clinic_kpis(read_slot_fact(spark, data_dir))


def run_doctor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's monthly trend in utilization, no-show rate and revenue leakage."""
    return doctor_monthly_trend(read_slot_fact(spark, data_dir))
