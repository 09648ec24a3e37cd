"""Link related bookings: missed appointments and their follow-ups, or duplicate entries of a visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    struct,
    when,
)

from slotwise.functions.arithmetic import MONEY_TYPE
from slotwise.functions.bookings import is_missed
from slotwise.operators.as_of import with_next_event
from slotwise.operators.chains import follow_chains
from slotwise.operators.components import connected_components
from slotwise.operators.joins import join_summary, spread
from slotwise.operators.skew import has_hot_key
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.schema import BOOKING_KEY, FEED
from slotwise.sources.inputs import read_table
from slotwise.sources.scratch import stage

# Maximum number of days after a missed appointment for a new booking to count as its follow-up.
FOLLOW_UP_DAYS = 30


def rebooking_after_miss(
    clean: DataFrame, within_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return each no-show or cancellation with its follow-up booking, if any.

    The follow-up is the patient's first booking in the same specialty made after both the start
    time and the booking time of the missed appointment.
    """
    return _get_misses_with_follow_up(clean, within_days).selectExpr(
        *BOOKING_KEY,
        "appointment_status",
        "follow_up.appointment_id AS next_appointment_id",
        "follow_up.slot_id AS next_slot_id",
        "follow_up.at AS next_booked_at",
        "follow_up.appointment_status AS next_status",
        "datediff(follow_up.slot_date, slot_date) AS delay_days",
    )


def rebooking_chains(clean: DataFrame, within_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Traverse each missed booking's chain of follow-ups until one is not missed or none is left."""
    follow_up_keys = ("follow_up.appointment_id", "follow_up.slot_id", "patient_id")
    successor_key = when(
        is_missed("follow_up.appointment_status"),
        struct(*follow_up_keys, expr("follow_up.at AS booked_at")),
    )
    # A follow-up that was not missed ends the chain and loses no revenue, so it needs no edge.
    edges_df = (
        _get_misses_with_follow_up(clean, within_days)
        .withColumns({"node": struct(*BOOKING_KEY), "successor": successor_key})
        .selectExpr(
            "node",
            "successor",
            "int(follow_up IS NOT NULL) AS rebookings",
            "coalesce(follow_up.appointment_id, appointment_id) AS final_appointment_id",
            "coalesce(follow_up.slot_id, slot_id) AS final_slot_id",
            "coalesce(follow_up.appointment_status, appointment_status) AS final_status",
            "coalesce(datediff(follow_up.slot_date, slot_date), 0) AS total_delay_days",
            "revenue_lost AS chain_revenue_lost",
        )
    )
    return (
        follow_chains(
            edges_df, sums=["rebookings", "total_delay_days", "chain_revenue_lost"]
        )
        .withColumn("chain_revenue_lost", col("chain_revenue_lost").cast(MONEY_TYPE))
        .select("node.*", "*")
        .drop("node")
    )


def linked_booking_clusters(feed: DataFrame) -> DataFrame:
    """Cluster bookings that are likely one appointment, rescheduled or re-entered under a new id.

    Bookings are linked if they share an appointment id, or both slot and patient. Each cluster is a
    connected component, identified by its minimum appointment id. Unlinked bookings are excluded.
    """
    bookings_df = feed.select(*BOOKING_KEY)
    if has_hot_key(feed, BOOKING_KEY):
        # Deduplicate first: identical rows compress so well that Spark would not detect join skew.
        bookings_df = stage(bookings_df.distinct())
    # Nodes are appointment ids. An id with several bookings gets a self-loop. Ids that share a slot
    # and patient each get an edge to their minimum id, which avoids generating all pairs.
    key_varies_sql = " OR ".join(
        f"min({column}) < max({column})" for column in BOOKING_KEY[1:]
    )
    self_loops_df = (
        bookings_df.groupBy("appointment_id")
        .agg(expr(key_varies_sql).alias("varies"))
        .filter("varies")
        .selectExpr("appointment_id AS src", "appointment_id AS dst")
    )
    visit_keys = ["slot_id", "patient_id"]
    duplicate_visits_df = stage(
        bookings_df.groupBy(visit_keys)
        .agg(
            F.min("appointment_id").alias("dst"),
            F.max("appointment_id").alias("largest"),
        )
        .filter("dst < largest")
    )
    visit_edges_df = bookings_df.join(duplicate_visits_df, visit_keys).selectExpr(
        "appointment_id AS src", "dst"
    )
    edges_df = self_loops_df.unionByName(visit_edges_df.filter("src <> dst").distinct())

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "appointment_id"
    )
    members_df = stage(
        spread(bookings_df.join(stage(components_df), "appointment_id")).distinct()
    )
    cluster_stats_df = members_df.groupBy("component").agg(
        F.min("appointment_id").alias("cluster_id"),
        count("*").alias("cluster_bookings"),
        count_distinct("slot_id").alias("cluster_slots"),
    )
    return join_summary(members_df, cluster_stats_df, ["component"]).drop("component")


def _get_misses_with_follow_up(clean: DataFrame, within_days: int) -> DataFrame:
    """Return missed bookings with a nullable ``follow_up`` struct, whose ``at`` is its booking time."""
    join_keys = ("patient_id", "specialty_id")
    outcome_columns = ("appointment_status", "slot_date")
    staged_df = stage(
        clean.select(
            *BOOKING_KEY, "specialty_id", *outcome_columns, "slot_start", "revenue_lost"
        )
    )
    missed_df = staged_df.filter(is_missed()).withColumn(
        "at", greatest("slot_start", "booked_at")
    )
    candidates_df = staged_df.selectExpr(
        *join_keys, "booked_at AS at", "appointment_id", "slot_id", *outcome_columns
    )
    valid_follow_up = expr(
        f"if(follow_up.at <= at + INTERVAL {within_days} DAYS, follow_up, NULL)"
    )
    joined_df = with_next_event(missed_df, candidates_df, join_keys, "at", "follow_up")
    return joined_df.withColumn("follow_up", valid_follow_up)


def run_rebooking_after_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missed booking with the patient's next booking in the same specialty."""
    return rebooking_after_miss(read_clean_appointments(spark, data_dir))


def run_rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status and total lost revenue of each missed booking's rebooking chain."""
    return rebooking_chains(read_clean_appointments(spark, data_dir))


def run_linked_booking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct bookings that likely represent the same appointment."""
    return linked_booking_clusters(read_table(spark, data_dir, FEED))
