"""Deduplication that keeps one complete row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    penalties: Sequence[Column],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``values`` of each key's top-ranked row, plus ``aggregates`` over all its rows.

    ``penalties`` are conditions that lower a row's priority, most severe first. Ties are broken by
    ``values`` in ascending order, nulls last, so the result does not depend on input order.

    Rows are selected by aggregation, so each task shuffles only one row per key.
    """
    tiebreakers = [
        F.expr(expr) for value in values for expr in (f"{value} IS NULL", value)
    ]
    # Build the struct before the aggregation so Spark can include it in the scan's codegen stage.
    ranked = df.withColumn("_rank", struct(*penalties, *tiebreakers))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = ranked.groupBy(*keys).agg(F.expr("min(_rank) AS _best"), *agg_exprs)
    return grouped.selectExpr(
        *keys, *(f"_best.{value}" for value in values), *aggregates
    )
