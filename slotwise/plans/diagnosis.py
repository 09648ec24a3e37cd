"""Root cause analysis of revenue leakage changes and low doctor utilization."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, struct

from slotwise.functions.arithmetic import MONEY_TYPE, ratio
from slotwise.functions.dates import truncate_to_month
from slotwise.plans.actions import LOW_UTILIZATION_THRESHOLD
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.plans.fact import read_slot_fact
from slotwise.plans.measures import summarize, aggregate_totals


def decompose_leakage_change(clean: DataFrame) -> DataFrame:
    """Decompose each specialty's change in revenue leakage since its previous month with data.

    ``volume_effect`` is the change due to appointment volume alone. ``miss_rate_effect`` is the
    further change due to the rate of no-shows and late cancellations, and ``fee_effect`` is the
    remainder, due to the fees of those visits. The three sum to ``leakage_change``. If the previous
    month had no such misses, the entire change is attributed to the miss rate.
    """
    count_measures = (
        "appointments",
        "no_show_appointments",
        "late_cancelled_appointments",
    )
    group_columns = ("specialty_id", "month_start")
    appointments = clean.withColumn("month_start", truncate_to_month("slot_date"))
    monthly_totals = aggregate_totals(
        appointments, group_columns, [*count_measures, "revenue_leakage"]
    ).selectExpr(
        *group_columns,
        "appointments",
        "no_show_appointments + late_cancelled_appointments AS lost_appointments",
        "revenue_leakage",
    )

    def scale_prior_leakage(count_column: str) -> str:
        """Build SQL that scales the prior month's leakage by the growth in ``count_column``."""
        numerator_sql = f"prior.revenue_leakage * CAST({count_column} AS decimal(14,0))"
        return (
            f"CAST(try_divide({numerator_sql}, prior.{count_column}) AS {MONEY_TYPE})"
        )

    prior_month = lag(struct("*")).over(
        Window.partitionBy("specialty_id").orderBy("month_start")
    )
    effects = {
        "leakage_change": "revenue_leakage - prior.revenue_leakage",
        "volume_effect": "at_new_volume - prior.revenue_leakage",
        "miss_rate_effect": "at_new_misses - at_new_volume",
        "fee_effect": "revenue_leakage - at_new_misses",
    }
    return (
        monthly_totals.withColumn("prior", prior_month)
        .filter("prior IS NOT NULL")
        .selectExpr(
            "*",
            f"{scale_prior_leakage('appointments')} AS at_new_volume",
            f"coalesce({scale_prior_leakage('lost_appointments')}, revenue_leakage) AS at_new_misses",
        )
        .select(
            *monthly_totals.columns,
            *(expr(sql).cast(MONEY_TYPE).alias(name) for name, sql in effects.items()),
        )
    )


def find_underused_time_blocks(
    fact: DataFrame,
    min_available: int = 20,
    utilization_threshold: Decimal = LOW_UTILIZATION_THRESHOLD,
) -> DataFrame:
    """Find weekly time blocks with utilization below both the threshold and the doctor's own rate.

    These are the sessions to close or move when a schedule is reviewed.
    """
    blocks = summarize(
        fact,
        ["doctor_id", "weekday_name", "time_block"],
        ["available_slots", "booked_slots", "unused_slots", "utilization_rate"],
    )
    doctor_window_sql = "OVER (PARTITION BY doctor_id)"
    doctor_rate = ratio(
        f"sum(booked_slots) {doctor_window_sql}",
        f"sum(available_slots) {doctor_window_sql}",
    )
    return (
        blocks.withColumn("doctor_utilization_rate", doctor_rate)
        .filter(col("available_slots") >= min_available)
        .filter(
            f"utilization_rate < least(doctor_utilization_rate, {utilization_threshold})"
        )
    )


def run_leakage_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, miss rate and fee effects on revenue leakage by specialty and month."""
    return decompose_leakage_change(read_clean_appointments(spark, data_dir))


def run_weak_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekdays and time blocks that lower each doctor's utilization."""
    return find_underused_time_blocks(read_slot_fact(spark, data_dir))
