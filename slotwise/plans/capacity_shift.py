"""Plan the reallocation of slots from underused schedules to specialties with long waits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lag

from slotwise.functions.arithmetic import ratio
from slotwise.operators.numbering import with_running_total
from slotwise.plans.actions import LOW_UTILIZATION_THRESHOLD
from slotwise.plans.capacity import SERVICE_KEY
from slotwise.plans.fact import read_slot_fact
from slotwise.plans.kpis import MIN_SCHEDULE_SLOTS
from slotwise.plans.measures import measure, build_rollup_aggregates, aggregate_totals
from slotwise.sources.scratch import stage

_SCHEDULE_KEY = ("doctor_id", "clinic_id", "specialty_id")
_MEASURES = ("utilization_rate", "avg_wait_time_days")


def build_capacity_shift_plan(
    fact: DataFrame,
    min_available: int = MIN_SCHEDULE_SLOTS,
    utilization_threshold: Decimal = LOW_UTILIZATION_THRESHOLD,
    target_utilization: Decimal = Decimal("0.80"),
) -> DataFrame:
    """Compute the slots to move from each underused schedule to its clinic's long-wait specialties.

    A specialty receives slots if it has long waits both network-wide and at that clinic. An
    underused schedule donates the slots it would not need at ``target_utilization``, unless its own
    specialty has long waits at either level. The least utilized schedules donate first. If a
    clinic's supply is below its demand, slots are allocated in proportion to each specialty's need.
    """
    schedules = stage(
        aggregate_totals(fact, [*_SCHEDULE_KEY, "specialty_name"], _MEASURES)
    )
    services = stage(_compute_service_wait_times(schedules))
    spare_slots_sql = (
        f"available_slots - bigint(ceil(booked_slots / {target_utilization})) AS spare"
    )
    underused = (
        schedules.join(
            services.filter("long_here OR long_overall"), list(SERVICE_KEY), "anti"
        )
        .selectExpr("*", measure("utilization_rate"), spare_slots_sql)
        .filter(
            f"available_slots >= {min_available} AND utilization_rate < {utilization_threshold}"
        )
        .filter("spare > 0")
    )
    sort_columns = ["clinic_id", "utilization_rate", "doctor_id", "specialty_id"]
    donors = with_running_total(underused, sort_columns, "spare", "given")
    clinic_supply = donors.groupBy("clinic_id").agg(
        F.sum("spare").alias("supply"), expr("min(given - spare) AS supply_start")
    )

    # Donors and receivers each cover a range of the cumulative supply; the overlap is what moves.
    receivers = services.filter("long_here AND long_overall").join(
        clinic_supply, "clinic_id"
    )
    return (
        donors.join(_allocate_supply_ranges(receivers), "clinic_id")
        .selectExpr(
            "doctor_id",
            "clinic_id",
            "specialty_id AS from_specialty_id",
            "available_slots",
            "booked_slots",
            "utilization_rate",
            "to_specialty_id",
            "to_specialty_name",
            "avg_wait_time_days",
            "target_wait_days",
            "least(given, share_end) - greatest(given - spare, share_start) AS slots_to_move",
        )
        .filter("slots_to_move > 0")
    )


def _compute_service_wait_times(schedules: DataFrame) -> DataFrame:
    """Compute waits per service, flagging service and specialty waits above the network average."""

    def avg_wait_over(window_sql: str) -> Column:
        return ratio(
            f"sum(lead_days) OVER ({window_sql})",
            f"sum(appointments) OVER ({window_sql})",
            places=1,
        )

    return (
        schedules.groupBy(*SERVICE_KEY, "specialty_name")
        .agg(*build_rollup_aggregates(_MEASURES))
        .selectExpr("*", measure("avg_wait_time_days"))
        .withColumns(
            {
                "target_wait_days": avg_wait_over(""),
                "overall": avg_wait_over("PARTITION BY specialty_id"),
            }
        )
        .filter("target_wait_days > 0")
        .withColumn("long_here", expr("avg_wait_time_days > target_wait_days"))
        .withColumn("long_overall", expr("overall > target_wait_days"))
    )


def _allocate_supply_ranges(receivers: DataFrame) -> DataFrame:
    """Allocate a range of the clinic's ``supply`` to each service, longest wait first.

    By Little's law, the wait for a given backlog is inversely proportional to the visits offered.
    """
    clinic_window = Window.partitionBy("clinic_id")
    priority_window = clinic_window.orderBy(desc("avg_wait_time_days"), "specialty_id")
    slots_needed = expr(
        "ceil(appointments * (avg_wait_time_days - target_wait_days) / target_wait_days)"
    )
    totals = {
        "needed": F.sum(slots_needed).over(priority_window),
        "demand": F.sum(slots_needed).over(clinic_window),
    }
    return (
        receivers.withColumns(
            {name: total.cast("decimal(18,0)") for name, total in totals.items()}
        )
        .withColumn(
            "share_end",
            expr("supply_start + needed * least(supply, demand) DIV demand"),
        )
        .withColumn(
            "share_start",
            coalesce(lag("share_end").over(priority_window), "supply_start"),
        )
        .selectExpr(
            "clinic_id",
            "specialty_id AS to_specialty_id",
            "specialty_name AS to_specialty_name",
            "avg_wait_time_days",
            "target_wait_days",
            "share_start",
            "share_end",
        )
    )


def run_capacity_shift_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slots to move from underused schedules to specialties with long waits."""
    return build_capacity_shift_plan(read_slot_fact(spark, data_dir))
