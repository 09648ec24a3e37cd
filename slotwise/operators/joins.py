"""Join helpers that mitigate key skew or avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from slotwise.operators.skew import fits_broadcast, find_hot_keys, is_small

# Orphan keys are hashed into this many buckets to bound the broadcast size.
ORPHAN_BUCKETS = 1 << 22


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was just aggregated by ``keys``.

    AQE splits a skewed key only if both sides of the join come directly from a shuffle. The
    aggregate is already partitioned by its keys and would skip that shuffle, so it is rebalanced.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys by ``id_col`` to spread them across tasks.

    AQE measures skew in compressed bytes, so it misses hot keys whose rows are very similar.
    Hot keys are detected in ``probe`` if given, which has the same keys but is cheaper to read.
    Salts are allocated in proportion to row count, to avoid replicating the lookup rows of every
    hot key to every task.
    """
    keys, hot_keys = list(keys), find_hot_keys(
        df if probe is None else probe, keys, "_share"
    )
    if hot_keys is None:
        return df.join(lookup, keys, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = broadcast(
        hot_keys.select(
            *keys, expr(f"int(ceil(_share * {4 * num_partitions})) AS _salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(F.hash(id_col), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return df.join(lookup, [*keys, "_salt"], how).drop("_salt", "_salts")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup``, handling skew even among exact duplicate rows.

    A lookup within the session's broadcast threshold is broadcast. Otherwise hot keys are salted
    by source partition ID, so the rows do not need a unique ID.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    tagged = df.withColumn("_origin", spark_partition_id())
    return join_salted(tagged, lookup, keys, "_origin", how, probe=df).drop("_origin")


def spread(joined: DataFrame) -> DataFrame:
    """Rebalance a join result before grouping it by the join keys.

    Otherwise Spark would reuse the join's partitioning and leave a hot key in a single task.
    """
    return joined.hint("rebalance")


def narrow_to(parents: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``parents`` table to the keys in a small ``batch`` before it is shuffled.

    This helps only if Spark can broadcast the batch's keys. Otherwise all parents are returned, so
    the caller must still join them to the batch.
    """
    if is_small(batch) and not is_small(parents):
        return parents.join(broadcast(batch.select(key).distinct()), key, "semi")
    return parents


def drop_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Semi join ``df`` to ``parents``. Suits wide input that is cheap to rescan, with few orphans.

    Orphan keys are found from the key column alone. Only rows that share a hash bucket with an
    orphan key are shuffled and checked; the rest skip the shuffle.
    """
    parents = parents.select(key)
    if fits_broadcast(parents):
        return df.join(parents, key, "semi").select(df.columns)
    bucket = pmod(F.hash(key), lit(ORPHAN_BUCKETS)).alias("_bucket")
    orphan_keys = df.select(key).distinct().join(parents, key, "anti")
    orphan_buckets = broadcast(orphan_keys.select(bucket).distinct())
    bucketed = df.select("*", bucket)
    validated = bucketed.join(orphan_buckets, "_bucket", "semi").join(
        parents, key, "semi"
    )
    return (
        bucketed.join(orphan_buckets, "_bucket", "anti")
        .unionByName(validated)
        .select(df.columns)
    )


def left_join_skewed(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``parents`` to ``children`` that are skewed on the join keys.

    AQE can split an outer join only on its preserved side, but an inner join on either side. So
    this unions an inner join for the matches with an anti join for the unmatched parents.
    """
    keys = list(keys)
    unmatched = parents.join(children.select(keys).distinct(), keys, "anti")
    return parents.join(children, keys).unionByName(unmatched, allowMissingColumns=True)
