"""FIFO allocation of openings to queue entries with deadlines.

A queue's openings are indexed in date order. An entry is eligible for those from ``first`` (the
earliest after its join date) up to but excluding ``limit`` (the earliest on or after its due
date). Allocation is a single scan of the queue with a pointer to the next free opening::

    pointer = max(pointer, first)
    if pointer < limit: assign opening ``pointer`` and increment the pointer

That scan is sequential, so a queue too long for one task is split into chunks, and each chunk's
starting pointer is computed from counts alone. Given only a block's row count per limit, the
pointer advances most when the rows are in ascending order of limit and least in descending order.
One pass over the counts therefore gives lower and upper bounds on every pointer. Row order matters
only in the few blocks whose bounds enclose one of their own limits, and only those are split, until
the bounds converge. The chunks are then scanned in parallel, with exactly the sequential result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from slotwise.operators.numbering import with_row_number
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import interim_tables, stage

register_pickle_by_value(__name__)

ROWS_PER_TASK = 1 << 20

_BLOCKS_PER_SPLIT = 64
_ROWS_PER_STEP = 8192


def allocate_openings(
    waitlist: DataFrame,
    openings: DataFrame,
    queue: Sequence[str],
    priority: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign each opening, in date order, to the first eligible unassigned row in its ``queue``.

    ``openings`` has one row per queue and ``day``, with that day's capacity in ``places``. A row of
    ``waitlist`` is eligible strictly between its ``joined_on`` and ``due_on`` dates. ``priority``
    must order each queue without ties and be consistent with ``joined_on``.

    Returns the allocated rows with their ``day`` and their 1-based ``place`` on that day. Both
    inputs are read several times, so they should be cheap to compute.
    """
    queue = list(queue)
    waitlist = waitlist.filter("datediff(due_on, joined_on) > 1")
    long_queues = (
        waitlist.groupBy(queue).count().filter(f"count > {rows_per_task}").select(queue)
    )
    calendars = openings.selectExpr("*", "-1L AS _chunk", "0L AS _pointer")
    chunks = waitlist.selectExpr("*", "-1L AS _chunk")

    if not long_queues.isEmpty():
        long_queues = stage(long_queues)
        numbered = with_row_number(
            waitlist.join(long_queues, queue), [*queue, *priority], "_position"
        ).withColumn("_chunk", expr(f"_position DIV {rows_per_task}"))
        long_queue_openings = openings.join(long_queues, queue)
        pointers = _compute_chunk_pointers(
            numbered, long_queue_openings, queue, rows_per_task
        )
        calendars = calendars.unionByName(openings.join(pointers, queue))
        chunks = chunks.join(long_queues, queue, "anti").unionByName(
            numbered.drop("_position")
        )

    columns = waitlist.columns

    def allocate(entries: pa.Table, calendar: pa.Table) -> pa.Table:
        entries = entries.select(columns).sort_by(
            [(column, "ascending") for column in priority]
        )
        return _allocate_chunk(entries, calendar.sort_by("day"))

    schema = waitlist.selectExpr(
        "*", "date(NULL) AS day", "bigint(NULL) AS place"
    ).schema
    chunk_keys = [*queue, "_chunk"]
    return (
        chunks.groupBy(chunk_keys)
        .cogroup(calendars.groupBy(chunk_keys))
        .applyInArrow(allocate, schema)
    )


def _compute_chunk_pointers(
    numbered: DataFrame, openings: DataFrame, queue: list[str], rows_per_task: int
) -> DataFrame:
    """Compute the exact starting ``_pointer`` for each ``_chunk`` of each queue."""
    block_keys = [*queue, "joined_on", "_block"]
    unresolved = numbered.withColumn("_block", expr(f"_chunk * {rows_per_task}"))
    schema = unresolved.selectExpr(
        *block_keys, "bigint(NULL) _pointer", "bigint(NULL) _undecided"
    ).schema

    def compute_bounds(counts: pa.Table, calendar: pa.Table) -> pa.Table:
        counts = counts.sort_by(
            [(name, "ascending") for name in ("joined_on", "_block", "due_on")]
        )
        return _bound_block_pointers(counts, calendar.sort_by("day"))

    with interim_tables(numbered.sparkSession) as materialize:
        counts = materialize(unresolved.groupBy(*block_keys, "due_on").count())
        while True:
            by_queue = counts.groupBy(queue).cogroup(openings.groupBy(queue))
            blocks = materialize(by_queue.applyInArrow(compute_bounds, schema))
            max_unresolved = blocks.agg(F.max("_undecided")).first()[0]
            if not max_unresolved:
                chunk = expr(f"_block DIV {rows_per_task} AS _chunk")
                return stage(
                    blocks.groupBy(*queue, chunk).agg(
                        F.min("_pointer").alias("_pointer")
                    )
                )
            to_split = blocks.filter("_undecided > 0").select(block_keys)
            block_size = ceil(max_unresolved / _BLOCKS_PER_SPLIT)
            unresolved = unresolved.join(to_split, block_keys, "semi").withColumn(
                "_block", expr(f"_position - (_position - _block) % {block_size}")
            )
            new_counts = unresolved.groupBy(*block_keys, "due_on").count()
            counts = materialize(
                counts.join(to_split, block_keys, "anti").unionByName(new_counts)
            )


def _find_eligible_openings(
    entries: pa.Table, calendar: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return each row's ``first`` and ``limit``, and the number of openings before each day."""
    days = calendar["day"].to_numpy()
    offsets = np.r_[0, np.cumsum(calendar["places"].to_numpy())]
    firsts = offsets[
        np.searchsorted(days, entries["joined_on"].to_numpy(), side="right")
    ]
    limits = offsets[np.searchsorted(days, entries["due_on"].to_numpy(), side="left")]
    return firsts, limits, offsets


def _allocate_chunk(entries: pa.Table, calendar: pa.Table) -> pa.Table:
    """Allocate openings to the sorted entries of one chunk."""
    firsts, limits, offsets = _find_eligible_openings(entries, calendar)
    pointer = calendar["_pointer"][0].as_py() if calendar.num_rows else 0
    assignments = _assign_openings(firsts, limits, offsets, pointer)
    assigned_rows = np.flatnonzero(assignments >= 0)
    day_idx = np.searchsorted(offsets, assignments[assigned_rows], side="right") - 1
    return (
        entries.take(assigned_rows)
        .append_column("day", calendar["day"].take(day_idx))
        .append_column(
            "place", pa.array(assignments[assigned_rows] - offsets[day_idx] + 1)
        )
    )


def _assign_openings(
    firsts: np.ndarray, limits: np.ndarray, offsets: np.ndarray, pointer: int
) -> np.ndarray:
    """Return the index of the opening assigned to each row, or -1 if it is unassigned.

    All openings on a day have the same eligible rows, so each step assigns as many as possible.
    """
    assignments, row = np.full(len(firsts), -1), 0
    while row < len(firsts) and (pointer := max(pointer, firsts[row])) < offsets[-1]:
        capacity = offsets[np.searchsorted(offsets, pointer, side="right")] - pointer
        end = min(
            np.searchsorted(firsts, pointer, side="right"),
            row + max(capacity, _ROWS_PER_STEP),
        )
        assigned_rows = row + np.flatnonzero(limits[row:end] > pointer)[:capacity]
        assignments[assigned_rows] = pointer + np.arange(len(assigned_rows))
        pointer += len(assigned_rows)
        row = assigned_rows[-1] + 1 if len(assigned_rows) == capacity else end
    return assignments


def _bound_block_pointers(counts: pa.Table, calendar: pa.Table) -> pa.Table:
    """Return each block's minimum starting ``_pointer``, and its row count if it is unresolved."""
    firsts, limits, _ = _find_eligible_openings(counts, calendar)
    sizes = counts["count"].to_numpy()
    block_keys = np.c_[counts["joined_on"].cast("int32"), counts["_block"]]
    block_starts = np.flatnonzero(np.diff(block_keys, axis=0, prepend=-1).any(axis=1))
    low = high = 0
    pointers, unresolved_counts = [], []
    for start, end in pairwise([*block_starts.tolist(), counts.num_rows]):
        limit_counts = list(zip(limits[start:end].tolist(), sizes[start:end].tolist()))
        start_pointer = low = max(low, int(firsts[start]))
        high = max(high, low)
        for limit, size in limit_counts:
            high = max(high, min(high + size, limit))
        for limit, size in reversed(limit_counts):
            low = max(low, min(low + size, limit))
        # The block cannot advance the pointer past its highest limit, regardless of row order.
        upper_bound = min(high, limit_counts[-1][0])
        pointers.append(start_pointer)
        order_matters = any(
            start_pointer < limit < upper_bound for limit, _ in limit_counts
        )
        unresolved_counts.append(sizes[start:end].sum() if order_matters else 0)
    return (
        counts.drop_columns(["due_on", "count"])
        .take(block_starts)
        .append_column("_pointer", pa.array(pointers, pa.int64()))
        .append_column("_undecided", pa.array(unresolved_counts, pa.int64()))
    )
