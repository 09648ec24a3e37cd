"""Exact substring deduplication: remove every span that occurs more than once in the corpus.

Duplicates are found using suffix indexes of bounded size (see ``suffix_index``). For exact results,
identical text windows must be routed to the same index. Each window therefore selects an *anchor*,
a substring determined only by its content (a mod-minimizer: Groot Koerkamp and Pibiri, 2024).
Consecutive windows with the same anchor form a *segment*, and segments are sharded by anchor.

* A segment with a unique anchor cannot contain duplicates, so its text is never indexed.
* Identical texts and identical segments are indexed once, with an occurrence count.
* A skewed anchor (too many distinct segments) is replaced by longer ones, up to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    split_batches_by_bytes,
    sliding_uint64,
    flatten_bytes,
    expand_group_indices,
    counts_to_offsets,
    run_starts,
    mix64,
)
from slotwise.llm.documents import (
    compute_once,
    digest,
    null_to_empty,
    pack_rows,
    read_documents,
    unpack_rows,
)
from slotwise.llm.suffix_index import sum_weights_by_window
from slotwise.operators.joins import join_lookup, join_summary
from slotwise.operators.unions import union_by_name
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import Stage, interim_tables, stage

register_pickle_by_value(__name__)

MIN_REPEAT_BYTES = 200

# Texts are read in overlapping chunks of this many windows to bound array sizes per task.
_CHUNK_WINDOWS = 1 << 17

# Periodic text has the same anchor throughout, so segments are capped at about this many windows.
_SEGMENT_WINDOWS = 256


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Add each text's maximal duplicate spans as ``removed``, along with the remaining text.

    A UTF-8 byte is removed if it is in a substring of ``min_bytes`` that also occurs elsewhere, in
    the same document or another. All occurrences are removed, so duplicate rows of at least that
    length lose all their text. Spans are zero-based (``start``, ``end``) byte offsets, end
    exclusive. ``kept_bytes`` concatenates the remaining bytes; in ``kept_text``, a character split
    by a span boundary becomes U+FFFD. Null, empty and short texts have no spans. Each task indexes
    about ``shard_bytes`` at a time.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes.")
    texts = docs.filter(octet_length("text") >= min_bytes).select(
        digest("text").alias("digest"), col("text").cast("binary").alias("bytes")
    )
    full_text_spans = (
        texts.groupBy("digest", length("bytes").alias("end"))
        .count()
        .filter("count > 1")
        .select("digest", lit(0).alias("start"), "end")
    )
    with interim_tables(docs.sparkSession) as materialize:
        spans = stage(
            _merge_spans(
                _repeats(texts, min_bytes, shard_bytes, materialize).unionByName(
                    full_text_spans
                )
            )
        )

    rows = join_lookup(
        pack_rows(docs, digest=digest("text")), spans, ["digest"], "left"
    )
    rows = compute_once(rows, removed=coalesce("spans", array()))
    rows = compute_once(
        rows, kept_bytes=_remove_spans(null_to_empty("row.text"), col("removed"))
    )
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return unpack_rows(rows, "removed", "kept_bytes", kept_text=kept_text)


def _repeats(
    texts: DataFrame, window_size: int, shard_bytes: int, materialize: Stage
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` of the duplicate spans in the distinct texts."""
    # An anchor is shared by up to `width` windows and is `width - 1` bytes shorter than a window.
    width = 1 << max((window_size - 7) // 3, 1).bit_length() - 1
    pending = materialize(_find_shared_segments(texts, window_size, width, materialize))
    finalized, total_bytes = [], 0
    while True:
        anchor_loads = materialize(
            pending.select("anchor", "length", xxhash64("bytes"))
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("length").alias("load"))
        )
        is_skewed = (col("load") > shard_bytes) & lit(width > 1)
        unskewed_load = F.sum(when(~is_skewed, col("load")))
        n_skewed, unskewed_bytes = anchor_loads.agg(
            count_if(is_skewed), unskewed_load
        ).first()
        total_bytes += unskewed_bytes or 0
        if not n_skewed:
            break
        # Materialize so Spark knows the size and broadcasts a small table, avoiding two shuffles.
        skewed_anchors = materialize(anchor_loads.filter(is_skewed).select("anchor"))
        width = max(width // 8, 1)
        finalized.append(pending.join(skewed_anchors, "anchor", "anti"))
        skewed_segments = pending.join(skewed_anchors, "anchor", "semi")
        pending = materialize(
            _split_into_segments(skewed_segments, window_size, width, with_bytes=True)
        )

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, window_size)

    segments = union_by_name([*finalized, pending]).withColumn(
        "segment", digest("bytes")
    )
    shard = pmod("anchor", lit(total_bytes // shard_bytes + 1)).alias("shard")
    repeated_runs = (
        segments.groupBy(shard, "segment", "bytes")
        .count()
        .groupBy("shard")
        .applyInArrow(find_shard_repeats, "segment binary, first long, last long")
    )
    return segments.join(repeated_runs, "segment").selectExpr(
        "digest",
        "int(start + first) AS start",
        f"int(start + last + {window_size}) AS end",
    )


def _find_shared_segments(
    texts: DataFrame, window_size: int, width: int, materialize: Stage
) -> DataFrame:
    """Return the segments of distinct texts with a non-unique ``anchor``, including ``bytes``."""
    chunk_starts = sequence(lit(0), length("bytes") - window_size, lit(_CHUNK_WINDOWS))
    chunks = texts.withColumn("start", explode(chunk_starts)).withColumn(
        "bytes", substring("bytes", col("start") + 1, _CHUNK_WINDOWS + window_size - 1)
    )
    with interim_tables(texts.sparkSession) as materialize_temp:
        segments = materialize_temp(
            _split_into_segments(chunks, window_size, width, with_bytes=False)
        )
        location_hash = xxhash64("digest", "start")
        is_repeated = bool_or("periodic") | (
            F.min(location_hash) != F.max(location_hash)
        )
        shared_anchors = (
            segments.groupBy("anchor").agg(is_repeated.alias("recurs")).filter("recurs")
        )
        candidates = materialize(
            join_summary(segments, shared_anchors.select("anchor"), ["anchor"])
            .groupBy("digest", "chunk")
            .agg(collect_set(struct("anchor", "start", "length")).alias("segments"))
        )
    return (
        chunks.withColumnRenamed("start", "chunk")
        .dropDuplicates(["digest", "chunk"])
        .join(candidates, ["digest", "chunk"])
        .select("digest", "chunk", "bytes", inline("segments"))
        .withColumn("bytes", expr("substring(bytes, start - chunk + 1, length)"))
    )


def _split_into_segments(
    chunks: DataFrame, window_size: int, width: int, with_bytes: bool
) -> DataFrame:
    """Split text chunks into segments, flagged ``periodic`` if their anchor repeats within them."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", _CHUNK_WINDOWS):
            data, offsets = flatten_bytes(batch["bytes"])
            chunk_idx, pos = expand_group_indices(np.diff(offsets) - window_size + 1)
            transitions, anchors = _select_anchors(
                data, offsets[chunk_idx] + pos, window_size, width
            )
            boundaries = run_starts(
                anchors, chunk_idx[transitions], pos[transitions] // _SEGMENT_WINDOWS
            )
            first_windows = transitions[boundaries]
            lengths = np.diff(first_windows, append=len(chunk_idx)) + window_size - 1
            chunk_idx = chunk_idx[first_windows]
            pos = pos[first_windows]
            chunk_starts = batch["start"].to_numpy()[chunk_idx]
            segments = {
                "digest": batch["digest"].take(chunk_idx),
                "chunk": chunk_starts,
                "start": (chunk_starts + pos).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[boundaries].view(np.int64),
                "periodic": np.diff(boundaries, append=len(transitions)) > 1,
            }
            if with_bytes:
                segment_idx, byte_idx = expand_group_indices(lengths)
                content = data[(offsets[chunk_idx] + pos)[segment_idx] + byte_idx]
                segments["bytes"] = to_binary_array(content, counts_to_offsets(lengths))
            yield pa.record_batch(segments)

    schema = (
        "digest binary, chunk int, start int, length int, anchor long, periodic boolean"
    )
    return chunks.select("digest", "start", "bytes").mapInArrow(
        segment_batches, f"{schema}, bytes binary" if with_bytes else schema
    )


def _select_anchors(
    data: np.ndarray, window_starts: np.ndarray, window_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows where the anchor position changes, and those anchors' hashes.

    An anchor starts within a window's first ``width`` bytes, a multiple of ``width`` before the
    8-byte sequence with the smallest hash. Its length is the maximum that fits in every window
    that could select it.
    """
    byte_ngrams = sliding_uint64(data)
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = byte_ngrams * GOLDEN_GAMMA & ~position_mask | np.arange(
        len(data), dtype=np.uint64
    )
    covered = 1
    search_length = (window_size - 7) // width * width
    while covered < search_length:
        step = min(covered, search_length - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = window_starts + (
        (minimizers[window_starts].view(np.int64) - window_starts) & (width - 1)
    )

    transitions = run_starts(starts)
    starts = starts[transitions]
    hashes = np.zeros(len(transitions), np.uint64)
    last_offset = window_size - width - 7
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes = mix64(hashes + byte_ngrams[starts + offset])
    return transitions, hashes


def _find_repeats_in_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the ``first`` and ``last`` offsets of each run of duplicate windows per segment."""
    text, offsets = flatten_bytes(shard["bytes"])
    segment_idx, pos = expand_group_indices(np.diff(offsets))
    is_window_start = pos + window_size <= np.diff(offsets)[segment_idx]
    counts = shard["count"].to_numpy()[segment_idx] * is_window_start
    is_repeated = is_window_start & (
        sum_weights_by_window(text, counts, window_size) > 1
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    runs = {"first": pos[starts], "last": pos[ends - 1]}
    return pa.table({"segment": shard["segment"].take(segment_idx[starts]), **runs})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per text."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(window_spec))
        .groupBy("digest", "gaps")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("digest")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted ``spans``."""

    def concat_gaps(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(content))
        gaps = zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    # Bind the text as a lambda argument so it is cast once rather than once per gap.
    return transform(array(text.cast("binary")), concat_gaps)[0]


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
