"""Detect verbatim or paraphrased benchmark contamination in a corpus.

Each item is compared with sliding windows of about its own length. A window is a leak if its
word-level longest common subsequence (LCS) with the item meets a threshold, which is lower when the
answer is also present. Counting the item's rarest words gives an upper bound on the LCS length,
which prunes most windows without false negatives. Confirmed windows are ranked by LCS share, answer
presence, then cosine similarity in the corpus's latent space.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from slotwise.llm.arrays import split_batches_by_bytes, expand_group_indices
from slotwise.llm.documents import (
    digest,
    pack_rows,
    read_benchmark,
    read_documents,
    unpack_rows,
)
from slotwise.llm.latent_space import (
    BATCH_BYTES,
    NUM_TERMS,
    LatentSpace,
    fit_latent_space,
    hash_normalized_words,
    to_term_ids,
)
from slotwise.operators.joins import join_lookup
from slotwise.operators.unions import union_by_name
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import Stage, interim_tables, stage

register_pickle_by_value(__name__)

# Window widths are 2, 4, 8... times this many words, with 50% overlap.
_STRIP_WIDTH_WORDS = 8

# Look up enough of an item's rarest words that every leak contains at least this many of them.
_GUARANTEED_HITS = 2

# Approximate memory overhead per item, excluding its text.
_ITEM_OVERHEAD_BYTES = 64

_LEAK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)
_LEAK_DDL = "item_id long, lcs_share double, answer_found boolean, cosine double, near_word long"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a window as a leak."""

    # The fraction of an item's words that must appear in order, without and with its answer.
    min_lcs_share: float = 0.7
    min_lcs_share_with_answer: float = 0.5
    # An item without an answer is a completion task; this many trailing words form its answer.
    closing_words: int = 4
    # Shorter items can partially match by chance, so they must match in full, with any answer.
    min_item_words: int = 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matched benchmark items, sorted by id.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. Each leak has
    ``item_id``, ``lcs_share``, ``answer_found``, ``cosine`` and ``near_word``, the word offset of
    its best window; ties go to the earliest. Case and punctuation are ignored. ``space`` is fitted
    on ``docs`` if omitted, and does not affect which leaks are found: the result is equivalent to
    checking every window against every item.

    In scripts without spaces, each character is a word. An item with fewer than
    ``rules.min_item_words`` words must match verbatim, near its answer if it has one.

    Null and empty texts never match, in either input. Duplicate benchmark ids are reported once,
    and duplicate documents get identical results. The benchmark is broadcast in blocks of about
    ``block_bytes``, each of which requires one pass over the documents.
    """
    space = (space or fit_latent_space(docs)).whitened()
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text", f"string({answer_expr}) answer"
    )
    item_bytes = octet_length(concat_ws("", "text", "answer")) + _ITEM_OVERHEAD_BYTES
    texts = docs.select(digest("text").alias("digest"), "text")

    with interim_tables(docs.sparkSession) as materialize:
        items = materialize(items.distinct())
        num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
        block_id = pmod(xxhash64(*items.columns), lit(num_blocks))
        matches = union_by_name(
            _find_matching_windows(
                texts, items.filter(block_id == i).toArrow(), space, rules, materialize
            )
            for i in range(num_blocks)
        )
        rank_key = struct("lcs_share", "answer_found", "cosine", -col("near_word"))
        leaks = stage(
            matches.groupBy("digest", "item_id")
            .agg(max_by(struct(*_LEAK_SCHEMA.names), rank_key).alias("leak"))
            .groupBy("digest")
            .agg(sort_array(collect_list("leak")).alias("leaks"))
        )
    rows = join_lookup(
        pack_rows(docs, digest=digest("text")), leaks, ["digest"], "left"
    )
    return unpack_rows(
        rows, contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
    )


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Compute the LCS length with a bit-parallel algorithm, one bit per element of ``first``."""
    position_masks = {}
    for position, item in enumerate(first):
        position_masks[item] = position_masks.get(item, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matches = unmatched & mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def _find_matching_windows(
    texts: DataFrame,
    items: pa.Table,
    space: LatentSpace,
    rules: LeakRules,
    materialize: Stage,
) -> DataFrame:
    """Return one row for each confirmed match between a window and one of ``items``."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (items, space.weights, space.basis)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, *matrices = broadcast.value
        index = _BenchmarkIndex(block, LatentSpace(*matrices), rules)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            if matches := list(index.leaks(batch["text"])):
                rows, *fields = zip(*matches)
                leaks = pa.record_batch(fields, _LEAK_SCHEMA)
                yield leaks.append_column("digest", batch["digest"].take(list(rows)))

    try:
        return materialize(
            texts.mapInArrow(search_partition, f"{_LEAK_DDL}, digest binary")
        )
    finally:
        broadcast.destroy()


class _TextBatch:
    """Concatenated word hashes of a batch, with a positional index of terms in ``term_mask``."""

    def __init__(self, texts: pa.Array, term_mask: np.ndarray) -> None:
        self.words, self._offsets = hash_normalized_words(texts)
        positions = np.flatnonzero(term_mask.take(to_term_ids(self.words)))
        self._places = positions[np.argsort(self.words[positions])]
        self._sorted = self.words[self._places]

    def places(self, words: np.ndarray) -> np.ndarray:
        """Return the sorted positions of all occurrences of ``words``, which must be distinct."""
        starts = self._sorted.searchsorted(words)
        word_indices, offsets = expand_group_indices(
            self._sorted.searchsorted(words, "right") - starts
        )
        return np.sort(self._places[starts[word_indices] + offsets])

    def copies(self, phrase: np.ndarray, anchor: int) -> np.ndarray:
        """Find the starts of ``phrase`` via its word at ``anchor``. Matches may span texts."""
        starts = self.places(phrase[anchor : anchor + 1]) - anchor
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(self.words))]
        for offset, word in enumerate(phrase):
            if not len(starts):
                break
            starts = starts[self.words[starts + offset] == word]
        return starts

    def texts_at(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start offset and end offset of the text at each position."""
        rows = self._offsets.searchsorted(positions, "right") - 1
        return rows, self._offsets[rows], self._offsets[rows + 1]


class _BenchmarkItem:
    """A benchmark item with its window size and the lookup words used to find candidates."""

    def __init__(
        self,
        words: np.ndarray,
        answer: np.ndarray,
        space: LatentSpace,
        rules: LeakRules,
    ) -> None:
        def count_required_words(share: float) -> int:
            return bisect_left(
                range(len(words) + 1), share, key=lambda count: count / len(words)
            )

        self._words = words
        self._space = space
        self._vector = space.direction(words)
        self._answer = answer if len(answer) else words[-rules.closing_words :]
        self._anchor = space.rarest_first(self._answer)[0]
        self._needed = max(count_required_words(rules.min_lcs_share), 1)
        self._needed_with_answer = min(
            count_required_words(rules.min_lcs_share_with_answer), self._needed
        )

        width_exponent = round(np.log2(max(len(words) / (2 * _STRIP_WIDTH_WORDS), 1)))
        self._width = 2 * _STRIP_WIDTH_WORDS << width_exponent
        self._margin = 3 * len(words) // 4

        rare_indices = space.rarest_first(words)[
            : len(words) - self._needed_with_answer + _GUARANTEED_HITS
        ]
        self._rare = np.unique(words[rare_indices])
        self._others = np.isin(words, self._rare, invert=True).sum()
        self.sought = np.append(self._rare, self._answer[self._anchor])

    def leaks(self, batch: _TextBatch) -> Iterator[tuple]:
        """Yield ``(row, lcs_share, answer_found, cosine, near_word)`` for each matching window."""
        hits = batch.places(self._rare)
        answer_starts = batch.copies(self._answer, self._anchor)
        # A leak must contain either the answer or a cluster of rare words.
        last_hits = hits[self._needed - self._others - 1 :]
        first_hits = hits[: len(last_hits)]
        candidates = np.append(
            first_hits[last_hits - first_hits < self._width + 2 * self._margin],
            answer_starts,
        )
        if not len(candidates):
            return

        starts = self._windows_near(candidates, batch)
        rows, text_starts, text_ends = batch.texts_at(starts)
        span_starts = np.maximum(starts - self._margin, text_starts)
        span_ends = np.minimum(starts + self._width + self._margin, text_ends)
        max_answer_starts = np.minimum(
            span_ends + _STRIP_WIDTH_WORDS, text_ends - len(self._answer)
        )
        has_answer = (
            _count_between(answer_starts, span_starts, max_answer_starts + 1) > 0
        )
        min_lcs = np.where(has_answer, self._needed_with_answer, self._needed)

        item_words = self._words.tolist()
        # Upper bound on the LCS length: all hits plus all item words that were not looked up.
        for i in np.flatnonzero(
            _count_between(hits, span_starts, span_ends) + self._others >= min_lcs
        ):
            lcs = lcs_length(
                item_words, batch.words[span_starts[i] : span_ends[i]].tolist()
            )
            if lcs >= min_lcs[i]:
                window = batch.words[starts[i] : text_ends[i]][: self._width]
                cosine = round(float(self._space.direction(window) @ self._vector), 3)
                lcs_share = lcs / len(item_words)
                start = starts[i] - text_starts[i]
                yield rows[i], lcs_share, bool(has_answer[i]), cosine, start

    def _windows_near(self, positions: np.ndarray, batch: _TextBatch) -> np.ndarray:
        """Return the starts of all windows whose search span could include one of ``positions``."""
        stride = self._width // 2
        lookback = self._width + self._margin + _STRIP_WIDTH_WORDS
        _, text_starts, _ = batch.texts_at(positions)
        aligned = np.unique(positions - (positions - text_starts) % stride)[:, None]
        _, text_starts, text_ends = batch.texts_at(aligned)
        starts = aligned + stride * np.arange(
            -(lookback // stride), self._margin // stride + 2
        )
        return np.unique(starts[(starts >= text_starts) & (starts < text_ends)])


class _ShortBenchmarkItem:
    """A benchmark item that requires an exact match, near its answer if it has one."""

    def __init__(
        self, words: np.ndarray, answer: np.ndarray, space: LatentSpace
    ) -> None:
        self._words, self._answer = words, answer
        self._anchor = space.rarest_first(words)[0]
        self.sought = np.append(answer[:1], words[self._anchor])

    def leaks(self, batch: _TextBatch) -> Iterator[tuple]:
        """Yield ``_BenchmarkItem.leaks`` tuples, using each text's first match as the window."""
        starts = batch.copies(self._words, self._anchor)
        ends = starts + len(self._words)
        rows, text_starts, text_ends = batch.texts_at(starts)
        is_leak = ends <= text_ends
        if answer_length := len(self._answer):
            answer_starts = batch.copies(self._answer, 0)
            max_gap = 2 * _STRIP_WIDTH_WORDS
            min_answer_starts = np.maximum(
                starts - max_gap - answer_length, text_starts
            )
            max_answer_starts = np.minimum(ends + max_gap, text_ends - answer_length)
            num_before = _count_between(
                answer_starts, min_answer_starts, starts - answer_length + 1
            )
            is_leak &= (
                num_before + _count_between(answer_starts, ends, max_answer_starts + 1)
                > 0
            )
        rows, first_indices = np.unique(rows[is_leak], return_index=True)
        for row, start in zip(rows, (starts - text_starts)[is_leak][first_indices]):
            yield row, 1.0, True, 1.0, start


class _BenchmarkIndex:
    """A block of benchmark items and a mask of their lookup terms."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        def build_item(
            words: np.ndarray, answer: np.ndarray
        ) -> _BenchmarkItem | _ShortBenchmarkItem:
            if len(words) < rules.min_item_words:
                return _ShortBenchmarkItem(words, answer, space)
            return _BenchmarkItem(words, answer, space, rules)

        rows = zip(
            items["item_id"].to_pylist(), _words(items["text"]), _words(items["answer"])
        )
        self._items = [
            (item_id, build_item(words, answer))
            for item_id, words, answer in rows
            if len(words)
        ]
        self._sought = np.zeros(NUM_TERMS, bool)
        for _, item in self._items:
            self._sought[to_term_ids(item.sought)] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text's row index and the leak fields for each confirmed window."""
        batch = _TextBatch(texts, self._sought)
        for item_id, item in self._items:
            yield from ((row, item_id, *fields) for row, *fields in item.leaks(batch))


def _words(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = hash_normalized_words(texts)
    return [words[start:end] for start, end in pairwise(offsets)]


def _count_between(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.maximum(positions.searchsorted(ends) - positions.searchsorted(starts), 0)


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and similarity scores."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_max("leaks.lcs_share").alias("lcs_share"),
        array_max("leaks.cosine").alias("cosine"),
    )
