"""Forward as-of join: look up the next event after a timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from slotwise.operators.numbering import stage_sorted_ranges
from slotwise.operators.skew import find_hot_keys

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add to each probe the earliest event with the same ``keys`` and a strictly later timestamp.

    ``output_col`` is a struct of ``time_col`` followed by the other non-key columns of ``events``,
    which break ties. It is null if there is no later event.

    To avoid a range join, probes and events are unioned and sorted into one timeline per key. Hot
    keys are range-partitioned evenly, and per-range aggregates supply events from later ranges.
    """
    keys = list(keys)
    payload_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    timeline = events.select(
        *keys, time_col, struct(time_col, *payload_cols).alias("_event")
    )
    timeline = timeline.unionByName(probes, allowMissingColumns=True)
    hot_keys = find_hot_keys(timeline, keys)
    if hot_keys is None:
        return _with_next_event_in_group(timeline, keys, time_col, output_col).select(
            *probes.columns, output_col
        )

    # Events sort before probes at the same timestamp. The hash lets a skewed timestamp be split.
    sort_cols = [*keys, time_col, isnull("_event"), xxhash64(*timeline.columns)]
    hot_df = stage_sorted_ranges(
        timeline.join(broadcast(hot_keys), keys, "semi"), sort_cols
    ).drop("_id")
    cold_df = timeline.join(broadcast(hot_keys), keys, "anti").withColumn(
        "_range", lit(-1)
    )
    range_keys = [*keys, "_range"]
    later_ranges = (
        Window.partitionBy(keys).orderBy(desc("_range")).rowsBetween(*_PRECEDING_FRAME)
    )
    next_range_events = (
        hot_df.groupBy(range_keys)
        .agg(F.min("_event").alias("_first"))
        .select(*range_keys, F.min("_first").over(later_ranges).alias("_beyond"))
    )
    joined = _with_next_event_in_group(
        hot_df.unionByName(cold_df), range_keys, time_col, output_col
    ).join(next_range_events, range_keys, "left")
    return joined.select(
        *probes.columns, least(output_col, "_beyond").alias(output_col)
    )


def _with_next_event_in_group(
    timeline: DataFrame, keys: list[str], time_col: str, output_col: str
) -> DataFrame:
    """Return the probe rows, each with the next event that has the same ``keys``."""
    # Sort by time descending with probes first, so the frame excludes events at the same timestamp.
    window = Window.partitionBy(keys).orderBy(desc(time_col), isnotnull("_event"))
    result = timeline.withColumn(
        output_col, F.min("_event").over(window.rowsBetween(*_PRECEDING_FRAME))
    )
    return result.filter("_event IS NULL")
