"""Longest-processing-time (LPT) sharding: assign groups, largest first, to the least-loaded shard.

A single heap over all groups would run in one task, so only the largest groups, whose order
determines the balance, share a heap. The rest are hash-partitioned into bounded partitions (lanes).
Each lane runs LPT in its own task, starting from its share of the load from the largest groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from slotwise.llm.documents import (
    digest,
    null_to_empty,
    pack_rows,
    read_documents,
    unpack_rows,
)
from slotwise.operators.joins import join_summary
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import interim_tables, stage

register_pickle_by_value(__name__)

DEFAULT_NUM_SHARDS = 24

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# A group's rows are numbered in up to this many hash buckets, so large groups do not cause skew.
_NUM_BUCKETS = 1 << 16

_LANE_GROUPS_PER_SHARD = 200


def record_bytes() -> Column:
    """Return the stored size of a document in bytes."""
    return octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int = DEFAULT_NUM_SHARDS,
    group: Column | str = "text",
    size: Column | None = None,
    largest_groups: int | None = None,
    lane_groups: int | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Rows with the same value in the string or binary column ``group`` get consecutive slots in one
    shard; nulls form one group. ``size`` defaults to ``record_bytes``, and null or negative sizes
    count as 0. Ties between groups are broken by digest, so reruns are deterministic. Duplicate
    rows each get a slot. If there are fewer groups than shards, some shards stay empty.

    Up to ``largest_groups`` groups are scheduled together first, and the rest are split into lanes
    of about ``lane_groups`` groups; both default to 200 per shard. Each lane increases the
    imbalance by at most the size of one of its groups.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    lane_groups = lane_groups or _LANE_GROUPS_PER_SHARD * num_shards
    largest_groups = lane_groups if largest_groups is None else largest_groups
    rows = pack_rows(
        docs,
        size=greatest(record_bytes() if size is None else size, lit(0)).cast("long"),
        group=digest(group),
        piece=pmod(xxhash64("doc_id"), lit(_NUM_BUCKETS)),
    )
    with interim_tables(docs.sparkSession) as materialize:
        totals = F.sum("size").alias("size"), F.sum("rows").alias("rows")
        buckets = materialize(
            rows.withColumn("rows", lit(1)).groupBy("group", "piece").agg(*totals)
        )
        groups = materialize(buckets.groupBy("group").agg(*totals))
        scheduled = materialize(
            _schedule_groups(groups, num_shards, largest_groups, lane_groups)
        )
        slot_offsets = stage(_compute_slot_offsets(buckets, scheduled))

    bucket_row_num = row_number().over(
        Window.partitionBy("group", "piece").orderBy("row.doc_id")
    )
    assigned = rows.join(slot_offsets, ["group", "piece"])
    return unpack_rows(
        assigned, "size", "shard", slot=col("first_slot") + bucket_row_num - 1
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_least_loaded(
    sizes: Sequence[int], loads: Sequence[int], first: int = 0
) -> list[int]:
    """Assign each size in order to the least-loaded shard, breaking ties from shard ``first``."""
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        assignments.append(shard)
    return assignments


def _schedule_groups(
    groups: DataFrame, num_shards: int, largest_groups: int, lane_groups: int
) -> DataFrame:
    """Assign each group a ``lane``, ``shard`` and ``rows_before``. Lane 0 holds the largest."""
    top_groups = (
        groups.select("size").orderBy(desc("size")).limit(largest_groups + 1).collect()
    )
    cutoff = top_groups[-1].size if len(top_groups) > largest_groups else -1
    largest_sizes = [row.size for row in top_groups if row.size > cutoff]
    loads = [0] * num_shards
    for size, shard in zip(largest_sizes, assign_least_loaded(largest_sizes, loads)):
        loads[shard] += size
    num_lanes = groups.count() // lane_groups + 1

    def schedule_lane(lane: pd.DataFrame) -> pd.DataFrame:
        lane_id = int(lane["lane"].iat[0])
        lane = lane.sort_values(["size", "group"], ascending=[False, True])
        initial_loads = [load // num_lanes if lane_id else 0 for load in loads]
        lane["shard"] = np.array(
            assign_least_loaded(lane["size"].tolist(), initial_loads, lane_id), np.int32
        )
        lane["rows_before"] = lane.groupby("shard")["rows"].cumsum() - lane["rows"]
        return lane.drop(columns="size")

    hashed_lane = pmod(xxhash64("group"), lit(num_lanes)) + 1
    lane = when(col("size") > cutoff, 0).otherwise(hashed_lane)
    schema = "group binary, rows long, lane long, shard int, rows_before long"
    return (
        groups.withColumn("lane", lane)
        .groupBy("lane")
        .applyInPandas(schedule_lane, schema)
    )


def _compute_slot_offsets(buckets: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Compute each bucket's ``shard`` and ``first_slot``, ordering by lane, group and bucket."""

    def sum_preceding_rows(partition_col: str, order_col: str) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - col("rows")

    lane_offsets = (
        scheduled.groupBy("shard", "lane")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "shard", "lane", sum_preceding_rows("shard", "lane").alias("lane_start")
        )
    )
    groups = join_summary(scheduled, lane_offsets, ["shard", "lane"]).drop("rows")
    return (
        buckets.select(
            "group", "piece", sum_preceding_rows("group", "piece").alias("in_group")
        )
        .join(groups, "group")
        .selectExpr(
            "group",
            "piece",
            "shard",
            "lane_start + rows_before + in_group AS first_slot",
        )
    )


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    return assign_shards(docs, group="digest", size=col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
