"""Row numbers and running totals over a global ordering.

An unpartitioned window would sort all rows in a single task. Instead, each task sorts one range
partition, and an offset for the preceding partitions is added. There is one offset per shuffle
partition regardless of data size, so the offsets are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from slotwise.operators.joins import join_summary
from slotwise.sources.scratch import stage


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a global 1-based row number, ordered by ``order_by``."""
    sorted_df = stage_sorted_ranges(df, order_by)
    cumulative_rows = F.sum("_rows").over(Window.orderBy("_range"))
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_range", (cumulative_rows - col("_last_id")).alias("_shift"))
    )
    numbered = sorted_df.join(broadcast(offsets), "_range").withColumn(
        output_col, expr("_id + _shift")
    )
    return numbered.select(*df.columns, output_col)


def with_row_number_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with a 1-based row number per group of ``keys``, for any group size."""
    numbered = with_row_number(df, [*keys, *order_by], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    row_num = col(output_col) - col("_first") + 1
    return (
        join_summary(numbered, group_starts, keys)
        .withColumn(output_col, row_num)
        .drop("_first")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the inclusive running total of ``amount_col`` over ``order_by``."""
    sorted_df = stage_sorted_ranges(df, order_by)
    cumulative_amount = F.sum("_amount").over(Window.orderBy("_range"))
    offsets = (
        sorted_df.groupBy("_range")
        .agg(F.sum(amount_col).alias("_amount"))
        .select("_range", (cumulative_amount - col("_amount")).alias("_shift"))
    )
    local_total = F.sum(amount_col).over(Window.partitionBy("_range").orderBy("_id"))
    summed = sorted_df.join(broadcast(offsets), "_range").withColumn(
        output_col, local_total + col("_shift")
    )
    return summed.select(*df.columns, output_col)


def stage_sorted_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df``, adding the partition ID ``_range`` and an ``_id`` that is consecutive within it.

    The result is staged because Spark resamples the range boundaries each time it runs a plan.
    """
    return stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
