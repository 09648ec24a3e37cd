"""Overlap detection for time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from slotwise.functions.dates import epoch_seconds

# Each grid bins time into cells of 2 ** bits seconds: roughly a second, a minute, an hour, etc.
_GRID_BITS = range(0, 48, 6)
_CELLS_PER_INTERVAL = 8


def find_overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Find overlapping pairs of intervals (``key``, ``id``, ``start``, ``end``) within each key.

    Returns ``key``, the smaller ``id``, the ``other_id`` and the overlap's ``start`` and ``end``.
    Intervals are end-exclusive, and empty intervals never overlap.

    Two intervals overlap when one starts inside the other. Each interval is exploded into the few
    cells it covers on a grid chosen by its length, and each start probes one cell per grid. The
    join therefore compares only nearby intervals, regardless of rows per key or interval length.
    """
    grid_cases = " ".join(
        f"WHEN last - first <= {_CELLS_PER_INTERVAL << bits} THEN {bits}"
        for bits in _GRID_BITS
    )
    spans = (
        intervals.filter("start < end")
        .withColumns({"first": epoch_seconds("start"), "last": epoch_seconds("end")})
        .withColumn("grid", expr(f"CASE {grid_cases} END"))
    )
    grids_in_use = [row.grid for row in spans.select("grid").distinct().collect()]

    covered_cells = expr(
        "explode(sequence(shiftright(first, grid), shiftright(last, grid)))"
    )
    earlier = spans.withColumn("cell", covered_cells).alias("earlier")
    later = (
        spans.withColumn("grid", explode(lit(grids_in_use).cast("array<int>")))
        .withColumn("cell", expr("shiftright(first, grid)"))
        .alias("later")
    )
    return (
        earlier.join(later.hint("merge"), ["key", "grid", "cell"])
        .filter("(earlier.start, earlier.id) < (later.start, later.id)")
        .filter("later.start < earlier.end")
        .selectExpr(
            "key",
            "least(earlier.id, later.id) AS id",
            "greatest(earlier.id, later.id) AS other_id",
            "later.start",
            "least(earlier.end, later.end) AS end",
        )
    )
