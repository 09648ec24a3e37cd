"""Resolve chains of links to their terminal nodes by pointer jumping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotwise.sources.scratch import interim_tables, stage


def follow_chains(links: DataFrame, sums: Sequence[str]) -> DataFrame:
    """For each ``node``, follow ``successor`` pointers until reaching null.

    Returns one row per node, with the columns in ``sums`` summed along its chain and all other
    columns taken from the terminal row. Chains may merge but must be acyclic, and every successor
    must exist as a node.

    Each iteration replaces a node's successor with its successor's successor, doubling the distance
    covered. A chain of n links takes log2(n) iterations, and only unresolved nodes are rewritten.
    """
    terminal_cols = [
        column for column in links.columns if column != "node" and column not in sums
    ]
    with interim_tables(links.sparkSession) as materialize:
        current_df = materialize(links)
        resolved_df = current_df.filter("successor IS NULL")
        while not (
            unresolved_df := current_df.filter("successor IS NOT NULL")
        ).isEmpty():
            successors = resolved_df.unionByName(unresolved_df).alias("ahead")
            current_df = materialize(
                unresolved_df.alias("here")
                .join(successors, expr("here.successor = ahead.node"))
                .selectExpr(
                    "here.node",
                    *(f"ahead.{column}" for column in terminal_cols),
                    *(f"here.{column} + ahead.{column} AS {column}" for column in sums),
                )
            )
            resolved_df = resolved_df.unionByName(
                current_df.filter("successor IS NULL")
            )
        return stage(resolved_df.drop("successor"))
