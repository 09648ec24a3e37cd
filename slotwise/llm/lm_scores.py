"""Score documents with a Stupid Backoff language model (Brants, Popat, Xu, Och and Dean, 2007).

The plan is relational: explode the texts into n-grams, aggregate them into hash-partitioned count
tables, join the n-grams to those tables, and sum the scores per document. All n-grams are counted,
and no table is ever broadcast or collected.

One row per n-gram would take many times the space of the text, so n-grams are packed into arrays:
each shuffled row holds all distinct n-grams of one block of documents for one partition. This also
pre-aggregates frequent n-grams before the shuffle, and allows counts to be returned without their
keys.

A frequent n-gram is still emitted by every block. To limit skew, blocks are hashed into aggregation
groups (``team``) of bounded size, each with its own count tables. These tables request the global
totals the same way blocks do, using finer partitions. Regardless of corpus size, each task receives
only one group's rows and each row holds many n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from slotwise.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    hash_ngrams,
    hash_words,
    expand_group_indices,
    counts_to_offsets,
    run_lengths,
)
from slotwise.llm.documents import read_documents
from slotwise.operators.unions import union_by_name
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import interim_tables, stage

register_pickle_by_value(__name__)

# The sender is the id of the block or count table that issued the request.
_REQUEST_DDL = "sender long, team long, scored boolean, partition long, ngrams binary, counts binary"
_RESPONSE_DDL = "sender long, partition long, counts binary"


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 << 20,
    partition_ngrams: int = 1_000_000,
    waves: int = 3,
    team_size: int = 16_384,
) -> DataFrame:
    """Score each document with an n-gram language model.

    Returns ``doc_id``, ``n_words``, ``n_unseen``, ``n_full_order``, ``log10_score`` and
    ``perplexity``. A word's score is the count of the longest observed n-gram ending in it, divided
    by the count of that n-gram's context, times ``backoff`` for each dropped context word. An unseen
    word backs off once more, to a count of one. N-grams have A-Z lowercased and never span documents.

    Counts come from ``training_docs``. If it is omitted, ``docs`` is scored leave-one-out: a row's
    own n-grams are excluded, but those of its duplicates still count. A null or empty text scores 0
    and has null perplexity. Each input row produces one output row; other columns are ignored.

    A task holds one block of ``block_bytes``, or one partition of ``partition_ngrams`` from at most
    about ``team_size`` senders. Partitions are joined in ``waves`` passes to reduce peak shuffle
    storage. None of these settings affects the scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be positive, and the backoff factor between 0 and 1."
        )
    if team_size < 2:
        raise ValueError("A team must have room for two senders.")
    leave_one_out = training_docs is None
    block_dfs = [
        _serialize_blocks(docs, block_bytes, scored=True, counted=leave_one_out)
    ]
    if not leave_one_out:
        training_texts = training_docs.select(lit(None).alias("doc_id"), "text")
        block_dfs.append(
            _serialize_blocks(training_texts, block_bytes, scored=False, counted=True)
        )

    with interim_tables(docs.sparkSession) as materialize:
        blocks = materialize(
            union_by_name(block_dfs).withColumn("block", monotonically_increasing_id())
        )
        totals = blocks.selectExpr(
            "count(*)", "sum(words)", "sum(if(counted, words, 0))"
        ).first()
        n_blocks, n_words, n_training_words = (total or 0 for total in totals)
        n_groups = n_blocks // team_size + 1
        partitions = order * n_words // (n_groups * partition_ngrams) + 1
        assigned_blocks = blocks.withColumn(
            "team", pmod(xxhash64("block"), lit(n_groups))
        )
        requests_by_wave = (
            _emit_count_requests(assigned_blocks, order, partitions, wave, waves)
            for wave in range(min(waves, partitions))
        )
        counts = union_by_name(
            materialize(_count_and_join(requests, n_groups, partitions, team_size))
            for requests in requests_by_wave
        )

        def score_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
            documents = _deserialize_block(block["documents"][0])
            ngram_counts = _collect_counts_in_hash_order(responses)
            return _score_block(
                documents, ngram_counts, n_training_words, leave_one_out, order, backoff
            )

        cogrouped = (
            blocks.filter("scored").groupBy("block").cogroup(counts.groupBy("sender"))
        )
        schema = "doc_id long, n_words long, n_unseen long, n_full_order long, log10_score double"
        scores = stage(cogrouped.applyInArrow(score_cogroup, schema))
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _serialize_blocks(docs: DataFrame, block_bytes: int, **flags: bool) -> DataFrame:
    """Return one row per block: ``documents`` as a compressed Arrow stream and its ``words`` count."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in split_batches_by_bytes(batches, "text", block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            words, _ = hash_words(batch["text"])
            stream = sink.getvalue().to_pybytes()
            yield pa.record_batch({"documents": [stream], "words": [len(words)]})

    texts = docs.select(col("doc_id").cast("long"), "text")
    blocks = texts.mapInArrow(serialize_batches, "documents binary, words long")
    return blocks.withColumns({name: lit(value) for name, value in flags.items()})


def _deserialize_block(documents: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(documents.as_py(), options=options).read_next_batch()


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes, a mask of valid (length, last word) pairs, and each word's text index."""
    words, offsets = hash_words(texts)
    text_indices, positions = expand_group_indices(np.diff(offsets))
    valid_mask = positions >= np.arange(order)[:, None]
    return (
        np.stack(list(hash_ngrams(words, order)))[valid_mask],
        valid_mask,
        text_indices,
    )


def _emit_count_requests(
    blocks: DataFrame, order: int, partitions: int, wave: int, waves: int
) -> DataFrame:
    """Emit each block's count requests for the partitions in the given wave."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams, _, _ = _extract_ngrams(
                _deserialize_block(block["documents"][0])["text"], order
            )
            ngrams = ngrams[_assign_partitions(ngrams, partitions) % waves == wave]
            ngrams, counts = np.unique(ngrams, return_counts=True)
            counts = (counts * block["counted"][0].as_py()).astype(np.uint32)
            sender, team, scored = (
                block[name][0].as_py() for name in ("block", "team", "scored")
            )
            yield _build_request_batch(sender, team, scored, ngrams, counts, partitions)

    return blocks.mapInArrow(build_requests, _REQUEST_DDL)


def _assign_partitions(ngrams: np.ndarray, partitions: int) -> np.ndarray:
    """Range-partition n-grams by hash, so that partition order preserves hash order."""
    return ((ngrams >> 32) * partitions >> 32).view(np.int64)


def _build_request_batch(
    sender: int,
    team: int,
    scored: bool,
    ngrams: np.ndarray,
    counts: np.ndarray,
    partitions: int,
) -> pa.RecordBatch:
    """Pack a sender's sorted, distinct ``ngrams`` and local ``counts`` into one row per partition."""
    offsets = counts_to_offsets(run_lengths(_assign_partitions(ngrams, partitions)))
    return pa.record_batch(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "team": pa.repeat(team, len(offsets) - 1),
            "scored": pa.repeat(scored, len(offsets) - 1),
            "partition": _assign_partitions(ngrams[offsets[:-1]], partitions),
            "ngrams": to_binary_array(ngrams, offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _count_and_join(
    questions: DataFrame, n_groups: int, partitions: int, team_size: int
) -> DataFrame:
    """Aggregate corpus-wide n-gram counts and join them to the requests of scored senders."""
    table_id = col("team") * partitions + col("partition")
    grouped_requests = questions.withColumn("table", table_id).groupBy("table")

    def resolve_locally(requests: pa.Table) -> pa.Table:
        return _look_up_counts(requests, *_count_table(requests))

    if n_groups == 1:
        return grouped_requests.applyInArrow(resolve_locally, _RESPONSE_DDL)

    n_parent_groups = ceil(n_groups / team_size)
    parent_partitions = partitions * ceil(n_groups / n_parent_groups)

    def build_parent_requests(requests: pa.Table) -> pa.Table:
        ngrams, counts = _count_table(requests)
        sort_indices = np.argsort(ngrams)
        sender = requests["table"][0].as_py()
        team = requests["team"][0].as_py() % n_parent_groups
        batch = _build_request_batch(
            sender,
            team,
            True,
            ngrams[sort_indices],
            counts[sort_indices],
            parent_partitions,
        )
        return pa.table(batch)

    def resolve_from_parent(requests: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, _ = _count_table(requests)
        return _look_up_counts(
            requests, np.sort(ngrams), _collect_counts_in_hash_order(responses)
        )

    parent_requests = grouped_requests.applyInArrow(build_parent_requests, _REQUEST_DDL)
    totals = _count_and_join(
        parent_requests, n_parent_groups, parent_partitions, team_size
    )
    return grouped_requests.cogroup(totals.groupBy("sender")).applyInArrow(
        resolve_from_parent, _RESPONSE_DDL
    )


def _count_table(questions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per distinct n-gram. Inputs are 32-bit from blocks and 64-bit from count tables."""
    ngrams = flatten_bytes(questions["ngrams"])[0].view(np.uint64).copy()
    counts, _ = flatten_bytes(questions["counts"])
    counts = counts.view(f"u{len(counts) // len(ngrams)}").copy()
    occurrences = pa.table({"ngram": ngrams, "count": counts})
    table = occurrences.group_by("ngram", use_threads=False).aggregate(
        [("count", "sum")]
    )
    return table["ngram"].to_numpy(), table["count_sum"].to_numpy()


def _look_up_counts(
    questions: pa.Table, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Look up the n-grams of scored senders in a count table, which must contain all of them."""
    scored_requests = questions.filter(questions["scored"])
    ngram_bytes, offsets = flatten_bytes(scored_requests["ngrams"])
    matched_counts = counts[
        pc.index_in(ngram_bytes.view(np.uint64).copy(), pa.array(ngrams)).to_numpy()
    ]
    packed_counts = to_binary_array(matched_counts, offsets // ngrams.itemsize)
    return scored_requests.select(["sender", "partition"]).append_column(
        "counts", packed_counts
    )


def _collect_counts_in_hash_order(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one sender, in n-gram hash order."""
    return flatten_bytes(responses.sort_by("partition")["counts"])[0].view(np.int64)


def _score_block(
    documents: pa.RecordBatch,
    ngram_counts: np.ndarray,
    n_training_words: int,
    leave_one_out: bool,
    order: int,
    backoff: float,
) -> pa.Table:
    """Score a block, given ``ngram_counts`` for its distinct n-grams in hash order."""
    ngrams, valid_mask, text_indices = _extract_ngrams(documents["text"], order)
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    ngram_counts = np.repeat(ngram_counts, run_lengths(ngrams))
    flat_indices = np.flatnonzero(valid_mask)[sort_indices]
    n_words = np.bincount(text_indices, minlength=len(documents))
    if leave_one_out:
        in_doc_counts = run_lengths(ngrams, np.tile(text_indices, order)[flat_indices])
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
        n_training_words = n_training_words - n_words[text_indices]
    counts = np.zeros(valid_mask.shape, np.int64)
    counts.put(flat_indices, ngram_counts)

    scores = np.maximum(counts[0], backoff) / np.maximum(n_training_words, 1)
    for context_length in range(1, order):
        context_counts = np.maximum(np.roll(counts[context_length - 1], 1), 1)
        backoff_scores = scores * np.where(valid_mask[context_length], backoff, 1)
        scores = np.where(
            counts[context_length] > 0,
            counts[context_length] / context_counts,
            backoff_scores,
        )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": n_words,
            "n_unseen": np.bincount(
                text_indices[counts[0] == 0], minlength=len(documents)
            ),
            "n_full_order": np.bincount(
                text_indices[counts[-1] > 0], minlength=len(documents)
            ),
            "log10_score": np.bincount(
                text_indices, np.log10(scores), len(documents)
            ).astype(float),
        }
    )


def run_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model."""
    return score_documents(read_documents(spark, data_dir))
