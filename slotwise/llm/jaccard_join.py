"""Exact Jaccard similarity self-join of documents on their word shingles.

The join partitions the Jaccard metric space into regions around pivots. Large regions are split
across the cluster and smaller ones within a task (see ``voronoi``). Links (matching pairs) are
counted and merged into components locally, so the full list of pairs is never materialized.

Pivots cannot separate unrelated documents, which are all at distance 1 from every pivot. The initial
regions are therefore candidate components from prefix filtering, with provably no links between
them: a document can lack only a few shingles of a match, so the two must share one of their rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from slotwise.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    hash_ngrams,
    hash_words,
    counts_to_offsets,
    run_starts,
)
from slotwise.llm.documents import (
    NOT_SPACE,
    digest,
    null_to_empty,
    pack_rows,
    read_documents,
    unpack_rows,
)
from slotwise.llm.voronoi import (
    BOTH,
    CLIQUE,
    LEFT,
    LINKS_SCHEMA,
    PIVOT_SAMPLE_SIZE,
    RIGHT,
    Cells,
    choose_cells,
    join_region,
    split_region,
)
from slotwise.operators.components import connected_components
from slotwise.operators.joins import join_lookup, join_summary
from slotwise.operators.unions import union_by_name
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import Stage, interim_tables, stage

register_pickle_by_value(__name__)

_MEMBER_COLUMNS = ("node", "copies", "side", "shingles")

# Regions with at most this many documents run in one task, regardless of document length.
_MAX_UNSPLITTABLE_DOCS = 4

# Caps how much one split can shrink a region, which bounds the replication of each member.
_MAX_SHRINK_FACTOR = 4


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria, plus task size limits that do not affect the result."""

    similarity: float = 0.8
    shingle_words: int = 5
    # A region within both limits is joined in a single task.
    task_docs: int = 1024
    task_shingles: int = 2_000_000
    # A cell or window pair with at most this many documents is not split further.
    leaf_docs: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.leaf_docs < 2:
            raise ValueError(f"Unusable settings: {self}")

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(10**6)


def jaccard_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` (the connected component's minimum id).

    Each document is represented by its set of 64-bit shingle hashes, with A-Z lowercased; a text
    shorter than the shingle width forms one shingle. Two rows are linked if their similarity is at
    least the threshold. ``n_links`` counts the other rows linked to a row, including its exact
    duplicates. Null, empty and blank texts have no shingles and no links.
    Null ids are ignored, so ``component_id`` is null only if all ids in the component are null.
    """
    clusters = _cluster_texts(docs, settings)
    joined = join_lookup(pack_rows(docs, digest=digest("text")), clusters, ["digest"])
    component_id = expr("if(n_shingles > 0, leader.doc_id, row.doc_id)")
    return unpack_rows(
        joined, "n_shingles", component_id=component_id, n_links=col("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_groups`` group, breaking ties by hash."""
    leaders = _cluster_texts(docs, settings).filter(
        "n_shingles > 0 AND digest = leader.digest"
    )
    packed = pack_rows(docs, leader=struct("doc_id", digest("text").alias("digest")))
    row_number = F.row_number().over(
        Window.partitionBy("leader").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        packed.join(leaders, "leader", "semi")
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return deduplicated.select("row.*").union(
        docs.filter(~null_to_empty("text").rlike(NOT_SPACE))
    )


def _cluster_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``n_links`` and the cluster ``leader`` per distinct text."""
    docs = docs.select("doc_id", digest("text").alias("digest"), "text")
    with interim_tables(docs.sparkSession) as materialize:
        texts = _deduplicate_texts(docs, settings, materialize)
        candidate_nodes = texts.filter("NOT isolated").select(
            "digest", "node", "copies"
        )
        candidates = (
            docs.drop("doc_id")
            .dropDuplicates(["digest"])
            .join(candidate_nodes, "digest")
        )
        shingled = materialize(
            _with_shingles(candidates.drop("digest"), settings.shingle_words)
        )

        members = shingled.join(
            _find_candidate_components(shingled, settings), "node"
        ).withColumns({"region": col("component").cast("string"), "side": lit(BOTH)})
        matches = materialize(
            union_by_name(_join_regions(members, settings, materialize))
        )
        edges = matches.selectExpr("node AS src", "partner AS dst").distinct()
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        linked = materialize(
            connected_components(edges).join(link_counts, "node").join(texts, "node")
        )

        doc_key = struct("doc_id", "digest")
        leader = min_by(doc_key, struct(isnull("doc_id"), doc_key))
        leaders = linked.groupBy("component").agg(leader.alias("leader"))
        with_leaders = join_summary(linked, leaders, ["component"]).select(
            "node", "links", "leader"
        )
        return stage(
            texts.join(with_leaders, "node", "left").select(
                "digest",
                "n_shingles",
                expr(
                    "if(n_shingles > 0, coalesce(links, 0) + copies - 1, 0) AS n_links"
                ),
                coalesce("leader", doc_key).alias("leader"),
            )
        )


def _deduplicate_texts(
    docs: DataFrame, settings: JoinSettings, materialize: Stage
) -> DataFrame:
    """Return each distinct text's ``node`` id, ``copies``, minimum ``doc_id`` and ``isolated`` flag.

    A text is isolated if too many of its shingles are unique to it to reach the threshold. Sampling
    one hash range is enough to prove this for most texts; the rest go through the join.
    """
    with interim_tables(docs.sparkSession) as materialize_temp:
        sampled = materialize_temp(
            _with_shingles(
                docs, settings.shingle_words, (1 - settings.threshold) * 3 / 2
            )
        )
        sampled = sampled.withColumn("owner", xxhash64("digest"))
        unshared_counts = (
            sampled.select("owner", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("private"))
        )
        texts = sampled.groupBy("owner", "digest", "n_shingles").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
        )
        has_unique_hash = F.count("*").over(Window.partitionBy("owner")) == 1
        max_overlap = expr("n_shingles - coalesce(private, 0)")
        is_isolated = expr("n_shingles = 0") | has_unique_hash & ~_has_min_overlap(
            max_overlap, settings
        )
        return materialize(
            texts.join(unshared_counts, "owner", "left")
            .select(
                "digest",
                "n_shingles",
                "copies",
                "doc_id",
                is_isolated.alias("isolated"),
            )
            .withColumn("node", monotonically_increasing_id())
        )


def _find_candidate_components(
    shingled: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``node`` to ``component`` assignments such that no link crosses components.

    Uses prefix filtering: with shingles ranked from most to least frequent, two linked sets overlap
    enough that their rarest shared shingle must fall in the tail of both rankings.
    """
    postings = shingled.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    with interim_tables(shingled.sparkSession) as materialize:
        rare_postings = materialize(
            join_summary(postings, shared_shingles, ["shingle"])
            .withColumn("place", frequency_rank.cast("long"))
            .filter(_has_min_overlap(col("place"), settings))
            .select("shingle", col("node").alias("src"))
        )
        min_nodes = rare_postings.groupBy("shingle").agg(F.min("src").alias("dst"))
        edges = join_summary(rare_postings, min_nodes, ["shingle"]).filter("src <> dst")
        return connected_components(edges.select("src", "dst").distinct())


def _has_min_overlap(overlap: Column, settings: JoinSettings) -> Column:
    """Check whether ``overlap`` is large enough for a set of ``n_shingles`` to possibly match."""
    numerator, denominator = settings.threshold.as_integer_ratio()
    return overlap * denominator >= col("n_shingles") * numerator


def _join_regions(
    members: DataFrame, settings: JoinSettings, materialize: Stage
) -> Iterator[DataFrame]:
    """Yield (``node``, ``partner``, ``links``) DataFrames, splitting large regions until none remain."""
    for depth in count():
        members = materialize(members.select("region", *_MEMBER_COLUMNS))
        required_tasks = greatest(
            F.count("*") / settings.task_docs,
            F.sum(size("shingles")) / settings.task_shingles,
        )
        is_one_sided = F.min("side").eqNullSafe(RIGHT) | F.max("side").eqNullSafe(LEFT)
        regions = materialize(
            members.groupBy("region")
            .agg(
                when(F.count("*") > _MAX_UNSPLITTABLE_DOCS, ceil(required_tasks))
                .otherwise(1)
                .alias("tasks"),
                bool_or(col("side") == CLIQUE).alias("clique"),
                ((F.count("*") > 1) & ~is_one_sided).alias("has_pairs"),
                F.min("node").alias("partner"),
                F.sum("copies").alias("total"),
            )
            .filter("has_pairs")
        )
        if depth:
            clique_members = members.join(regions.filter("clique"), "region")
            yield clique_members.selectExpr(
                "node", "partner", "total - copies AS links"
            )
        small_region_members = members.join(
            regions.filter("NOT clique AND tasks = 1"), "region", "semi"
        )
        yield _join_in_tasks(small_region_members, settings, depth)
        large_regions = regions.filter("NOT clique AND tasks > 1").select(
            "region", "tasks"
        )
        if large_regions.isEmpty():
            return
        members = _split_regions_distributed(
            members.join(large_regions, "region"), settings.threshold, depth
        )


def _join_in_tasks(members: DataFrame, settings: JoinSettings, depth: int) -> DataFrame:
    threshold = settings.threshold
    leaf_docs = settings.leaf_docs

    def find_links(region: pa.Table) -> pa.Table:
        link_batches = join_region(
            region.select(_MEMBER_COLUMNS), threshold, leaf_docs, depth
        )
        return pa.Table.from_batches(link_batches, LINKS_SCHEMA)

    return members.groupBy("region").applyInArrow(
        find_links, "node long, partner long, links long"
    )


def _split_regions_distributed(
    members: DataFrame, threshold: Fraction, depth: int
) -> DataFrame:
    """Assign members to child regions, in hash buckets that each fill about one task once replicated."""

    def select_pivots(sample: pa.Table) -> pa.Table:
        shrink_factor = min(sample["tasks"][0].as_py() + 1, _MAX_SHRINK_FACTOR)
        pivots, slices = choose_cells(sample, threshold, shrink_factor)
        split_plan = sample.select(["region", "tasks"]).slice(0, 1)
        return split_plan.append_column("pivots", [[pivots]]).append_column(
            "slices", [[slices]]
        )

    def split_bucket(bucket: pa.Table, split_plan: pa.Table) -> pa.Table:
        bucket = bucket.select(["region", *_MEMBER_COLUMNS])
        if not len(bucket):
            return bucket
        pivots = [pivot.values.to_numpy() for pivot in split_plan["pivots"][0]]
        cells = Cells(pivots, split_plan["slices"][0].values.to_numpy())
        row_indices, child_ids, sides = split_region(bucket, cells, threshold, depth)
        child_regions = pc.binary_join_element_wise(
            bucket["region"][0], pc.cast(child_ids, "string"), "/"
        )
        replicated = bucket.drop(["region", "side"]).take(row_indices)
        return replicated.append_column("region", child_regions).append_column(
            "side", [sides]
        )

    member_hash = xxhash64("region", "node")
    n_buckets = col("tasks") * 2 * _MAX_SHRINK_FACTOR
    schema = "region string, tasks long, pivots array<array<long>>, slices array<long>"
    split_plans = (
        members.withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("region").orderBy(member_hash)),
        )
        .filter(col("turn") <= PIVOT_SAMPLE_SIZE)
        .groupBy("region")
        .applyInArrow(select_pivots, schema)
        .withColumn("portion", explode(sequence(lit(0), n_buckets - 1)))
    )
    bucketed = members.withColumn("portion", pmod(member_hash, n_buckets)).groupBy(
        "region", "portion"
    )
    return bucketed.cogroup(split_plans.groupBy("region", "portion")).applyInArrow(
        split_bucket,
        "region string, node long, copies long, side int, shingles array<long>",
    )


def _with_shingles(
    df: DataFrame, width: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Replace ``text`` with the total ``n_shingles`` and sorted ``shingles`` sampled by hash range."""
    max_hash = int(min(sample_fraction, 1) * (2**64 - 1)) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 1 << 20):
            shingles, offsets = shingle_sets(batch["text"], width)
            in_sample = shingles <= max_hash
            shingle_lists = to_list_array(
                shingles[in_sample], counts_to_offsets(in_sample)[offsets]
            )
            with_counts = batch.append_column("n_shingles", pa.array(np.diff(offsets)))
            yield with_counts.drop_columns("text").append_column(
                "shingles", shingle_lists
            )

    passthrough_ddl = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        shingle_batches, f"{passthrough_ddl}, n_shingles long, shingles array<long>"
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, offsets = hash_words(texts)
    ngrams = [hashes.view(np.int64) for hashes in hash_ngrams(words, width)]
    shingle_lists = []
    for start, end in pairwise(offsets.tolist()):
        context_length = max(min(end - start, width) - 1, 0)
        shingle_lists.append(
            np.sort(ngrams[context_length][start + context_length : end])
        )
    shingles = np.concatenate(shingle_lists)
    text_indices = np.repeat(
        np.arange(len(shingle_lists)), [len(hashes) for hashes in shingle_lists]
    )
    distinct = run_starts(shingles, text_indices)
    return shingles[distinct], np.searchsorted(
        text_indices[distinct], np.arange(len(shingle_lists) + 1)
    )


def run_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (5-word shingles, threshold 0.8)."""
    return jaccard_groups(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
