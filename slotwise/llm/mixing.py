"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Keys are range-sorted within each source, and a running
total of their sizes identifies the cutoff key where the source's budget is exhausted. Only keys and
sizes are shuffled: the documents themselves are just compared with their source's cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from slotwise.llm.documents import (
    NOT_SPACE,
    SPACE,
    compute_once,
    pack_rows,
    read_documents,
    unpack_rows,
    word_count,
)
from slotwise.operators.joins import join_lookup
from slotwise.operators.numbering import with_row_number, with_running_total
from slotwise.sources.scratch import interim_tables, stage

WEIGHT_CYCLE = (5, 2, 1)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "n"
    )
    weight = get(lit([float(weight) for weight in cycle]), (col("n") - 1) % len(cycle))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the amount ``taken`` per row.

    The total budget is ``total_share`` times the corpus size, split according to ``weights`` (one
    ``weight`` per ``source``). Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed. A source contributes exactly its rounded target: all its documents
    for each full epoch, then documents in random order, with the last one truncated. ``size``
    defaults to the word count.

    Null is treated as a regular source. Sources without a positive weight and rows with a null or
    non-positive size contribute nothing. Duplicate rows share a key and are sampled consecutively.
    The result depends on ``seed`` but not on row order or partitioning.
    """
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("long")
    key = xxhash64(lit(seed), "doc_id", "text")
    # Wrap the source in a struct to make the join key null-safe.
    keyed = pack_rows(docs, source=struct("source"), key=key, size=size)
    weights = weights.select(
        struct("source").alias("source"), col("weight").cast("double")
    )
    cutoffs = _compute_cutoffs(
        keyed, weights.filter("weight > 0"), total_share, max_epochs
    )

    rows = join_lookup(keyed, cutoffs, ["source"])
    is_at_cutoff = col("key").eqNullSafe(col("cut_key"))
    planned = (
        rows.filter(~is_at_cutoff)
        .withColumn("last_epoch", expr("if(key < cut_key, size, 0)"))
        .unionByName(_allocate_cutoff_amount(rows.filter(is_at_cutoff)))
    )
    sampled_size = expr("epochs * size + last_epoch")
    return unpack_rows(planned, "size", "source_size", "target", taken=sampled_size)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result to one row per document and ``epoch`` in which it is sampled.

    A partially sampled document is truncated to the corresponding fraction of its words.
    """
    rows = compute_once(pack_rows(plan), size=col("row.size"), taken=col("row.taken"))
    epochs = sequence(lit(0), expr("(taken - 1) div size"))
    copies = rows.select("*", explode(when(col("taken") > 0, epochs)).alias("epoch"))
    remaining = expr("taken - epoch * size")
    words = split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
    word_limit = F.round(word_count("row.text") * remaining / col("size")).cast("int")
    truncated_text = array_join(F.slice(words, 1, word_limit), "")
    text = when(remaining < col("size"), truncated_text).otherwise(col("row.text"))
    return unpack_rows(
        copies.withColumn("row", col("row").withField("text", text)), "epoch"
    )


def _compute_cutoffs(
    keyed: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's full ``epochs``, ``cut_key`` and the ``cut_amount`` sampled there."""
    with interim_tables(keyed.sparkSession) as materialize:
        sizes = materialize(
            keyed.groupBy("source", "key").agg(F.sum("size").alias("size"))
        )
        running_totals = with_running_total(sizes, ["source", "key"], "size", "through")
        running_totals = materialize(
            running_totals.withColumn("before", expr("through - size"))
        )
        sources = materialize(
            running_totals.groupBy("source")
            .agg(F.sum("size").alias("source_size"), F.min("before").alias("start"))
            .join(weights, "source", "left")
            .withColumn("cap", col("source_size") * float(max_epochs))
        )
        allocation = col("weight") * _amount_per_weight(sources, total_share)
        budget = least(F.round("target"), floor("cap")).cast("long")
        budgets = materialize(
            sources.withColumn("target", least("cap", coalesce(allocation, lit(0.0))))
            .withColumn("budget", budget)
            .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
            .withColumn("end", expr("start + budget - epochs * source_size"))
        )
        cutoffs = (
            join_lookup(running_totals, budgets, ["source"])
            .filter("before <= end AND end < through")
            .selectExpr("source", "key AS cut_key", "end - before AS cut_amount")
        )
        source_targets = budgets.select("source", "source_size", "target", "epochs")
        return stage(source_targets.join(cutoffs, "source", "left"))


def _allocate_cutoff_amount(cutoff_rows: DataFrame) -> DataFrame:
    """Add ``last_epoch`` by allocating ``cut_amount`` to the rows at each cutoff in size order.

    Any number of rows can share a cutoff key, so they are ranked separately per input partition.
    """
    group_keys = ["source", "size", "task"]
    staged = stage(cutoff_rows.withColumn("task", spark_partition_id()))
    running_total = F.sum("amount").over(
        Window.partitionBy("source").orderBy("size", "task")
    )
    offsets = (
        staged.groupBy(group_keys)
        .agg(F.sum("size").alias("amount"))
        .select(*group_keys, (running_total - col("amount")).alias("start"))
    )
    row_index = row_number().over(Window.partitionBy(group_keys).orderBy("key")) - 1
    remaining = col("cut_amount") - col("start") - row_index * col("size")
    last_epoch = greatest(least("size", remaining), lit(0))
    return staged.join(offsets, group_keys).select(
        *cutoff_rows.columns, last_epoch.alias("last_epoch")
    )


def _amount_per_weight(sources: DataFrame, total_share: float) -> float:
    """Return the allocation per unit of weight after redistributing the excess over each ``cap``.

    Each iteration runs one aggregation over the sources and caps at least one more of them.
    """
    per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * per_weight
        total, allocated, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not n_uncapped:
            return inf
        if n_uncapped == prev_n_uncapped:
            return per_weight
        per_weight = max(
            per_weight, (total * total_share - allocated) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix of 150% of the corpus, up to two epochs."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
