"""Latent semantic analysis: the top right singular vectors of a corpus's TF-IDF passage matrix.

The passage matrix A is never materialized. Each task computes its rows' contribution to the sketch
``A.T @ A @ Omega`` for a random matrix Omega. The partial sketches are summed, and a small
factorization recovers the singular vectors (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011, section 5.4). Feature hashing keeps matrix sizes independent of the corpus size.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from slotwise.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    hash_runs,
    expand_group_indices,
    counts_to_offsets,
    run_lengths,
)
from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

PASSAGE_WORDS = 32

# Size of the hashed vocabulary, with one weight per term. An extra term id pads short passages.
NUM_TERMS = 1 << 18

# Number of passage matrix columns. Terms are hashed into them with random signs.
NUM_FEATURES = 1 << 12

BATCH_BYTES = 2 << 20

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Unicode character name prefixes of scripts written without spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO",
    "YI ",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
    "TAI ",
    "NEW TAI",
    "JAVANESE",
    "BALINESE",
)

# Rows are projected in chunks of this many words so they fit in the CPU cache.
_CHUNK_WORDS = 1024

# Tree aggregation: the number of slices per partial sum, and the number of tasks merged at a time.
_SUM_PARTS, _SUM_FAN_IN = 16, 512


@dataclass(frozen=True)
class LatentSpace:
    """Signed IDF term weights, a ``basis`` with ``NUM_FEATURES`` rows, and its singular values."""

    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray | None = None

    def whitened(self) -> LatentSpace:
        """Return the space with all topics scaled to equal variance, as is standard for retrieval.

        Otherwise dominant topics, such as language, would make all passages look similar. The scale
        is regularized so that a direction unused by the corpus is weighted like a single passage.
        """
        scale = np.hypot(self.singular_values, 1).astype(np.float32)
        return LatentSpace(self.weights, self.basis / scale)

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of term ids. Vectors of adjacent passages are additive."""
        vectors = np.empty((len(passages), 1, self.basis.shape[1]), np.float32)
        weights = self.weights[passages][:, None, :]
        columns = passages & (NUM_FEATURES - 1)
        chunk_size = _CHUNK_WORDS // passages.shape[1]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(passages), chunk_size)
        ):
            np.matmul(
                weights[chunk],
                self.basis.take(columns[chunk], axis=0),
                out=vectors[chunk],
            )
        return vectors[:, 0]

    def direction(self, words: np.ndarray) -> np.ndarray:
        """Return the unit vector of one passage. Terms are deduplicated so repeats cannot dominate."""
        terms = np.unique(to_term_ids(words))
        vector = self.weights[terms] @ self.basis[terms & (NUM_FEATURES - 1)]
        return vector / max(np.linalg.norm(vector), 1e-9)

    def rarest_first(self, words: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``words`` by ascending passage frequency."""
        return np.argsort(-np.abs(self.weights[to_term_ids(words)]), kind="stable")


def fit_latent_space(
    docs: DataFrame,
    rank: int = 128,
    oversampling: int = 8,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit the space on all passages of all texts, in two passes plus one per power iteration.

    Power iterations sharpen the topics at the expense of rare words. If the corpus has fewer than
    ``rank`` dimensions (for example, when it is empty), the basis is padded with random directions.
    """
    counts = _sum_over_passages(
        docs, _count_passages, np.zeros(NUM_TERMS + 1, np.int64)
    )
    rng = np.random.default_rng(seed)
    idf = np.log((counts[NUM_TERMS] + 1) / (counts[:NUM_TERMS] + 1)) + 1
    weights = np.r_[idf * rng.choice([-1, 1], NUM_TERMS), 0].astype(np.float32)

    sketch = rng.standard_normal((NUM_FEATURES, rank + oversampling))
    for _ in range(power_iterations + 1):
        projection, _ = np.linalg.qr(sketch)
        sketch = _multiply_gram(
            docs, LatentSpace(weights, projection.astype(np.float32, order="C"))
        )
        # A small shift keeps the sketch at full rank.
        shift = 1e-4 * max(np.linalg.norm(sketch), 1)
        sketch = sketch + shift * projection

    core = projection.T @ sketch
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T
    basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    singular_values = np.sqrt(np.maximum(singular_values[:rank] ** 2 - shift, 0))
    return LatentSpace(
        weights, basis[:, :rank].astype(np.float32, order="C"), singular_values
    )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words like ``hash_words``, but with Unicode lowercasing and ignoring punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE.take(data)
    # U+0080 to U+00BF and U+2000 to U+203F are symbols, spaces, dashes and quotation marks.
    latin1_starts = np.flatnonzero(data[:-1] == 0xC2)
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_word[latin1_starts[:, None] + np.arange(2)] = in_word[
        punctuation_starts[:, None] + np.arange(3)
    ] = False

    starts, sizes, is_separator, is_unspaced = _classify_multibyte_chars(data)
    char_indices, byte_offsets = expand_group_indices(sizes[is_separator])
    in_word[starts[is_separator][char_indices] + byte_offsets] = False
    boundaries = np.concatenate(
        [offsets, starts[is_unspaced], (starts + sizes)[is_unspaced]]
    )
    words, word_offsets = hash_runs(data, boundaries, in_word)
    return words, word_offsets[: len(offsets)]


def to_term_ids(words: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return (words & (NUM_TERMS - 1)).view(np.int64)


def split_passages(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``width`` term ids, and return the rows and per-text counts."""
    lengths = np.diff(offsets)
    passage_counts = -(-lengths // width)
    passages = np.full((passage_counts.sum(), width), NUM_TERMS, np.int32)
    padding_before = width * counts_to_offsets(passage_counts)[:-1] - offsets[:-1]
    passages.put(
        np.arange(len(words)) + np.repeat(padding_before, lengths),
        words & (NUM_TERMS - 1),
    )
    return passages, passage_counts


def _classify_multibyte_chars(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return offsets, sizes, and separator and unspaced-script masks for 3- and 4-byte characters."""
    starts = np.flatnonzero(data >= 0xE0)
    sizes = 3 + (data[starts] >= 0xF0)
    code_points = (data[starts] & 0x0F).astype(np.int64)
    for byte_offset in range(1, 4):
        has_byte = sizes > byte_offset
        code_points[has_byte] = (
            code_points[has_byte] << 6 | data[starts[has_byte] + byte_offset] & 0x3F
        )
    code_points, inverse = np.unique(
        np.minimum(code_points, sys.maxunicode), return_inverse=True
    )
    unique_chars = list(map(chr, code_points))
    is_separator = [unicodedata.category(char)[0] in "PZ" for char in unique_chars]
    is_unspaced = [
        unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        for char in unique_chars
    ]
    return (
        starts,
        sizes,
        np.array(is_separator, bool)[inverse],
        np.array(is_unspaced, bool)[inverse],
    )


def _count_passages(passages: np.ndarray, counts: np.ndarray) -> None:
    """Add each term's passage frequency to ``counts``, using the padding slot for the passage total."""
    is_first = np.diff(passages, axis=1, prepend=-1) != 0
    counts[:NUM_TERMS] += np.bincount(passages[is_first], minlength=NUM_TERMS + 1)[
        :NUM_TERMS
    ]
    counts[NUM_TERMS] += len(passages)


def _multiply_gram(docs: DataFrame, projection: LatentSpace) -> np.ndarray:
    """Compute ``A.T @ A @ projection.basis``, where A has one L2-normalized TF-IDF row per passage."""
    broadcast_projection = docs.sparkSession.sparkContext.broadcast(
        (projection.weights, projection.basis)
    )

    def accumulate_product(passages: np.ndarray, product: np.ndarray) -> None:
        space = LatentSpace(*broadcast_projection.value)
        weights = space.weights[passages]
        row_indices = np.arange(passages.size) // PASSAGE_WORDS
        term_counts = run_lengths(passages.ravel(), row_indices)
        term_frequency = np.repeat(term_counts, term_counts).reshape(passages.shape)
        weights /= (term_frequency * weights**2).sum(axis=1, keepdims=True)

        vectors = space.embed(passages)
        columns = (passages.ravel() & (NUM_FEATURES - 1)).astype(np.uint16)
        sort_indices = np.argsort(columns, kind="stable")
        weights = weights.ravel()[sort_indices]
        row_indices = row_indices[sort_indices]
        bounds = counts_to_offsets(
            np.bincount(columns, minlength=NUM_FEATURES)
        ).tolist()
        for column, (start, end) in enumerate(pairwise(bounds)):
            product[column] += weights[start:end] @ vectors.take(
                row_indices[start:end], axis=0
            )

    try:
        return _sum_over_passages(
            docs, accumulate_product, np.zeros_like(projection.basis)
        ).astype(float)
    finally:
        broadcast_projection.destroy()


def _sum_over_passages(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray], None],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Fold each task's term-sorted passages into an array with ``accumulate``, then sum the arrays."""
    shape, dtype = zero_value.shape, zero_value.dtype
    bounds = np.linspace(0, zero_value.size, _SUM_PARTS + 1).astype(np.int64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            passages, _ = split_passages(
                *hash_normalized_words(batch["text"]), PASSAGE_WORDS
            )
            accumulate(np.sort(passages, axis=1), total)
        if total.any():
            values = to_binary_array(total.ravel(), bounds)
            yield pa.record_batch({"part": np.arange(_SUM_PARTS), "values": values})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        values = (
            flatten_bytes(partials["values"])[0].view(dtype).reshape(len(partials), -1)
        )
        return pa.table(
            {"part": partials["part"][:1], "values": [values.sum(axis=0).tobytes()]}
        )

    schema = "part long, values binary"
    sums = (
        docs.select("text")
        .mapInArrow(sum_partition, schema)
        .withColumn("team", (spark_partition_id() / _SUM_FAN_IN).cast("int"))
        .groupBy("part", "team")
        .applyInArrow(merge_partial_sums, schema)
        .groupBy("part")
        .applyInArrow(merge_partial_sums, schema)
    )
    buffer = b"".join(values for _, values in sorted(sums.collect()))
    return np.frombuffer(buffer, dtype).reshape(shape) if buffer else zero_value
