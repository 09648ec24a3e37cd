"""Metrics computed from sketches and histograms to avoid shuffling every patient or booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    to_date,
)

from slotwise.functions.dates import truncate_to_month
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.schema import FEED
from slotwise.sources.inputs import read_table

_MERGE_BRANCHES = 256


def approx_distinct_patients(clean: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate distinct patients over a cube of clinic and month (null means all values).

    Subtotals merge the HyperLogLog sketches of the finest-grained groups. The standard error is
    about ``1.04 / sqrt(2 ** sketch_bits)``, which is 0.6% by default.
    """
    sketches = clean.groupBy(
        "clinic_id", truncate_to_month("slot_date").alias("month_start")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg("patient_id", sketch_bits).alias("patients"),
    )
    return sketches.cube("clinic_id", "month_start").agg(
        F.sum("rows").alias("appointments"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def approx_wait_percentiles(
    clean: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute wait time percentiles by specialty and clinic, and by specialty alone (null clinic).

    Waits are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_columns = ("specialty_id", "clinic_id")
    histogram = (
        clean.groupBy(*group_columns, "wait_time_days")
        .count()
        .withColumn("clinic_id", explode(array("clinic_id", lit(None))))
        .groupBy(*group_columns, "wait_time_days")
        .agg(F.sum("count").alias("rows"))
    )
    group_window = Window.partitionBy(*group_columns)
    counts = {
        "appointments": F.sum("rows").over(group_window),
        "reached": F.sum("rows").over(group_window.orderBy("wait_time_days")),
    }
    percentile_exprs = (
        expr(
            f"min(wait_time_days) FILTER (WHERE 100 * reached >= {p} * appointments) p{p}_days"
        )
        for p in percentiles
    )
    return (
        histogram.withColumns(counts)
        .groupBy(*group_columns, "appointments")
        .agg(*percentile_exprs)
    )


def approx_frequent_bookers(
    feed: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find patient accounts with at least ``min_share`` of a booking month's feed rows.

    Uses a single-pass frequent-items sketch per month, sized to keep the count error below
    ``tolerance / 2`` of the month's rows. Every account at or above ``min_share`` is therefore
    reported, and none below ``min_share - tolerance``.
    """
    share_threshold = min_share - tolerance / 2
    top_k = round(2 / (min_share - tolerance))
    max_items_tracked = round(10 / tolerance)
    month = truncate_to_month(to_date("booked_at")).alias("booking_month")
    # Merge sketches in two stages so that no single task receives one from every scan task.
    sketches = (
        feed.withColumn("branch", pmod(spark_partition_id(), _MERGE_BRANCHES))
        .groupBy(month, "branch")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(patient_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        sketches.groupBy("booking_month")
        .agg(F.sum("rows").alias("month_rows"), expr(top_k_sql).alias("leaders"))
        .selectExpr(
            "booking_month",
            "month_rows",
            "inline(leaders) AS (patient_id, approx_rows)",
        )
        .filter(col("approx_rows") >= share_threshold * col("month_rows"))
        .select("booking_month", "patient_id", "month_rows", "approx_rows")
    )


def run_approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients per clinic."""
    return approx_distinct_patients(read_clean_appointments(spark, data_dir))


def run_approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail wait times by specialty and clinic."""
    return approx_wait_percentiles(read_clean_appointments(spark, data_dir))


def run_approx_frequent_bookers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with an outsize share of a month's feed, such as shared desk accounts."""
    return approx_frequent_bookers(read_table(spark, data_dir, FEED))
