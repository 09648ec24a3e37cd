"""Hot key detection, so that only skewed keys incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

# A task sorts about this many rows without spilling, even if they are wide.
ROWS_PER_TASK = 1_000_000

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 500_000

# Inputs smaller than this have few enough keys to broadcast.
SMALL_INPUT_BYTES = 32 << 20

# Tables with more rows than this are too large to broadcast, regardless of file size.
MAX_BROADCAST_ROWS = 2_000_000

_SAMPLES_PER_HOT_KEY = 50

# Any key outside the top N accounts for less than 1/N of the rows.
_MAX_HOT_KEYS_RETURNED = 100_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], share_col: str | None = None
) -> DataFrame | None:
    """Return the hot values of ``keys``, capped to be safe to broadcast, or None if there are none.

    Eagerly reads a small sample of the key columns, so correctness must not depend on the result.
    Uses row counts rather than file sizes because hot keys compress especially well.
    If given, ``share_col`` names an extra column with each key's fraction of all hot-key rows.
    """
    sample = rows.select(*keys).sample(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
    if len(sample.take(_SAMPLES_PER_HOT_KEY)) < _SAMPLES_PER_HOT_KEY:
        return None
    hot_counts = (
        sample.groupBy(*keys).count().filter(f"count >= {_SAMPLES_PER_HOT_KEY}")
    )
    top_keys = hot_counts.orderBy("count", ascending=False).take(_MAX_HOT_KEYS_RETURNED)
    if not top_keys:
        return None
    hot_keys = rows.sparkSession.createDataFrame(top_keys, hot_counts.schema)
    if share_col:
        hot_keys = hot_keys.withColumn(
            share_col, hot_keys["count"] / sum(row["count"] for row in top_keys)
        )
    return hot_keys.drop("count")


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``find_hot_keys`` detects any hot key."""
    return find_hot_keys(rows, keys) is not None


def partition_by_rows(
    rows: DataFrame, keys: Sequence[str], *inputs: DataFrame
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, sizing partitions for the total row count of ``inputs``.

    AQE sizes partitions by compressed bytes, but IDs take twenty times that space in a sort, so
    large inputs are counted eagerly. Keys are never split, so rule out hot keys first.
    """
    if not all(map(is_small, inputs)):
        num_partitions = ceil(sum(table.count() for table in inputs) / ROWS_PER_TASK)
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
            return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's estimate, based on file sizes, is below ``SMALL_INPUT_BYTES``."""
    return _estimated_bytes(rows) < SMALL_INPUT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def hint_merge_join_if_large(df: DataFrame) -> DataFrame:
    """Count a materialized table and prevent its broadcast if it is large but compresses well."""
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
