"""No-show risk factors and per-booking no-show predictions."""

from __future__ import annotations

from datetime import date
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from slotwise.functions.bookings import LONG_LEAD_DAYS, is_first_time, is_long_lead
from slotwise.models.odds import (
    COEFFICIENT_SOLVER,
    SCORING_SOLVER,
    fit_odds,
    fit_and_score,
)
from slotwise.models.solver import Solver
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.schema import BOOKING_KEY

# Inclusive upper bounds of the lead time buckets, in days. A final open-ended bucket follows.
_LEAD_BANDS = (-1, 7, LONG_LEAD_DAYS, 45)


def estimate_no_show_risk_factors(
    clean_df: DataFrame, penalty: float = 0.0005, solver: Solver = COEFFICIENT_SOLVER
) -> DataFrame:
    """Estimate the no-show odds ratio of each booking feature, controlling for the others."""
    factors = {
        "first_time": is_first_time(),
        "long_lead": is_long_lead(),
        "monday_morning": expr("weekday_name = 'Monday' AND time_block = 'morning'"),
        "friday_afternoon": expr(
            "weekday_name = 'Friday' AND time_block = 'afternoon'"
        ),
        "mobile_app": expr("source_channel = 'mobile_app'"),
        "specialty": col("specialty_name"),
    }
    model = fit_odds(
        clean_df.withColumns(factors), "is_no_show", list(factors), penalty, solver
    )
    terms = sorted(model.coefficients)
    table = {
        "term": pa.array(terms, pa.string()),
        "appointments": pa.array([model.rows[term] for term in terms], pa.int64()),
        "odds_ratio": pa.array(
            [exp(model.coefficients[term]) for term in terms], pa.float64()
        ),
    }
    return clean_df.sparkSession.createDataFrame(pa.table(table))


def predict_no_show_risk(
    clean_df: DataFrame, score_from: date, solver: Solver = SCORING_SOLVER
) -> DataFrame:
    """Train on visits before ``score_from`` and predict no-show probability for the rest.

    All features are known at booking time.
    """
    factors = {
        "specialty": col("specialty_id"),
        "first_time": is_first_time(),
        "age": col("age_group"),
        "channel": col("source_channel"),
        "lead_band": expr(
            " + ".join(f"int(booking_lead_days > {bound})" for bound in _LEAD_BANDS)
        ),
        "time_of_week": expr("weekday(slot_date) || time_block"),
    }
    features_df = clean_df.withColumns(factors).select(
        *BOOKING_KEY, "slot_date", "clinic_id", "is_no_show", *factors
    )
    predictions = fit_and_score(
        features_df,
        is_history=col("slot_date") < score_from,
        label="is_no_show",
        factors=list(factors),
        group="clinic_id",
        name="no_show_probability",
        solver=solver,
    )
    return predictions.select(*BOOKING_KEY, "is_no_show", "no_show_probability")


def run_no_show_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show odds ratios for patient type, lead time, time of week, channel and specialty."""
    return estimate_no_show_risk_factors(read_clean_appointments(spark, data_dir))


def run_no_show_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict no-show probability for upcoming bookings, to target reminders."""
    return predict_no_show_risk(read_clean_appointments(spark, data_dir), as_of)
