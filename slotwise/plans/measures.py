"""Shared definitions of all reported measures.

A measure is either an additive total or the ratio of two totals.
Coarser grains are rolled up from totals, never from rounded ratios.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from slotwise.functions.arithmetic import MONEY_TYPE, ratio_sql

# Outcome columns are null on unbooked slots, so their sums are null in a group without bookings.
TOTALS = {
    "total_slots": "count(*)",
    "available_slots": "count_if(is_available = 1)",
    "booked_slots": "sum(is_booked)",
    "unused_slots": "sum(is_unused)",
    "list_value": "sum(standard_fee)",
    "appointments": "count(appointment_id)",
    "total_appointments": "count(appointment_id)",
    "attended_appointments": "sum(is_attended)",
    "no_show_appointments": "sum(is_no_show)",
    "cancelled_appointments": "sum(is_cancelled)",
    "late_cancelled_appointments": "sum(is_late_cancelled)",
    "lead_days": "sum(booking_lead_days)",
    "revenue_leakage": "sum(revenue_lost)",
}


class Ratio(NamedTuple):
    """A ratio of two totals, rounded to ``places`` decimal places."""

    numerator: str
    denominator: str
    places: int = 4


RATIOS = {
    "no_show_rate": Ratio("no_show_appointments", "appointments"),
    "cancellation_rate": Ratio("cancelled_appointments", "appointments"),
    "late_cancellation_rate": Ratio("late_cancelled_appointments", "appointments"),
    "utilization_rate": Ratio("booked_slots", "available_slots"),
    "avg_wait_time_days": Ratio("lead_days", "appointments", places=1),
    "avg_booking_lead_days": Ratio("lead_days", "appointments", places=1),
    "average_fee": Ratio("list_value", "total_slots", places=2),
}


def get_required_totals(measures: Sequence[str]) -> list[str]:
    """Return the distinct names of the totals needed to compute ``measures``."""
    dependencies = (
        RATIOS[name][:2] if name in RATIOS else (name,) for name in measures
    )
    return list(dict.fromkeys(total for totals in dependencies for total in totals))


def aggregate_totals(
    df: DataFrame, group_keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate fact rows or cleaned appointments into the totals needed for ``measures``."""
    agg_exprs = [
        expr(f"{TOTALS[name]} AS {name}") for name in get_required_totals(measures)
    ]
    return df.groupBy(*group_keys).agg(*agg_exprs)


def build_rollup_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build the expressions that roll up the output of ``aggregate_totals`` to a coarser grain."""
    return [expr(f"sum({name}) AS {name}") for name in get_required_totals(measures)]


def measure(name: str) -> str:
    """Return the SQL expression that computes a measure from its totals, in its output type."""
    if name in RATIOS:
        return f"{ratio_sql(*RATIOS[name])} AS {name}"
    return (
        f"CAST({name} AS {MONEY_TYPE}) AS {name}" if name == "revenue_leakage" else name
    )


def report(
    totals_df: DataFrame, columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and compute ``measures`` from aggregated totals."""
    return totals_df.selectExpr(*columns, *map(measure, measures))


def summarize(
    df: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``measures`` for each group of fact rows or cleaned appointments.

    Returns a single row if ``group_keys`` is empty.
    """
    return report(aggregate_totals(df, group_keys, measures), group_keys, measures)
