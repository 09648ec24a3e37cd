"""Demand models for planned capacity: slot fill probability and weekly appointment forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
)

from slotwise.models.odds import SCORING_SOLVER, fit_and_score
from slotwise.models.solver import Solver
from slotwise.plans.capacity import SERVICE_KEY
from slotwise.plans.fact import aggregate_slot_occupancy
from slotwise.schema import Tables
from slotwise.sources.inputs import read_tables


def predict_slot_fill(
    tables: Tables, score_from: date, solver: Solver = SCORING_SOLVER
) -> DataFrame:
    """Train on available slots before ``score_from`` and predict fill probability for the rest."""
    factors = (*SERVICE_KEY, "slot_hour", "time_of_week")
    slots = (
        aggregate_slot_occupancy(tables)
        .filter("is_available = 1")
        .withColumn("time_of_week", expr("weekday(slot_date) || time_block"))
        .select("slot_id", "slot_date", "doctor_id", "is_booked", *factors)
    )
    predictions = fit_and_score(
        slots,
        is_history=col("slot_date") < score_from,
        label="is_booked",
        factors=factors,
        group="doctor_id",
        name="fill_probability",
        solver=solver,
    )
    return predictions.select("slot_id", "is_booked", "fill_probability")


def forecast_weekly_demand(
    tables: Tables, first_week: date, weeks: int = 12, prior_slots: int = 20
) -> DataFrame:
    """Return weekly forecast and actual appointments from ``first_week`` for services with history.

    Capacity is planned ahead and explains most of the weekly variation, so the forecast is the
    week's available slots times the service's historical appointments per slot. That rate is
    smoothed toward the network-wide rate with a prior weight of ``prior_slots`` slots.
    """
    days_ahead = datediff("slot_date", lit(first_week))
    # All history is aggregated into week -1.
    periods = (
        aggregate_slot_occupancy(tables, appointments=count("*"))
        .filter(days_ahead < 7 * weeks)
        .groupBy(
            *SERVICE_KEY,
            greatest(floor(days_ahead / 7), lit(-1)).cast("int").alias("week"),
        )
        .agg(
            expr("count_if(is_available = 1)").alias("slots"),
            expr("coalesce(sum(appointments), 0)").alias("booked"),
        )
    )
    window = Window.partitionBy()
    network_rate = F.sum("past.booked").over(window) / (
        F.sum("past.slots").over(window) + 1
    )
    rate = (col("past.booked") + prior_slots * network_rate) / (
        col("past.slots") + prior_slots
    )
    return (
        periods.groupBy(*SERVICE_KEY)
        .agg(
            expr("map_from_entries(collect_list((week, (slots, booked))))").alias(
                "periods"
            )
        )
        .withColumn("past", expr("periods[-1]"))
        .withColumn("rate", rate)
        .filter("past.booked > 0")
        .withColumn("week", explode(lit(list(range(weeks)))))
        .select(
            *SERVICE_KEY,
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            expr("coalesce(periods[week].booked, 0)").alias("actual_appointments"),
            expr("coalesce(periods[week].slots, 0) * rate").alias(
                "forecast_appointments"
            ),
        )
    )


def run_slot_fill_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict fill probability for upcoming slots, to identify low-demand time blocks early."""
    return predict_slot_fill(read_tables(spark, data_dir), as_of)


def run_weekly_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 10, 6)
) -> DataFrame:
    """Forecast appointments by clinic and specialty for each of the next twelve weeks."""
    return forecast_weekly_demand(read_tables(spark, data_dir), as_of)
