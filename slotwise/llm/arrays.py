"""Vectorized NumPy helpers for hashing the words and n-grams in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to ``target_size``, to within one item."""
    starts = run_starts(counts_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, target_bytes)
        )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position in the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run found by ``run_starts``."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between adjacent offsets as raw bytes; ``flatten_bytes`` reads them back."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and per-list offsets."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits by summing the hashes of its 8-byte chunks."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunks) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    group_ids, chunk_indices = expand_group_indices((lengths[long_ranges] - 1) // 8)
    range_ids = long_ranges[group_ids]
    offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        range_ids,
        hash_chunks(starts[range_ids] + offsets, lengths[range_ids] - offsets),
    )
    return hashes


def hash_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each run of bytes in a text selected by ``mask``, and per-text offsets."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return hash_ranges(data, starts, ends - starts), np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each ASCII-lowercased word, and per-text offsets into the hashes."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return hash_runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_ngrams(words: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to ``max_n``.

    Text boundaries are ignored; callers must discard n-grams that extend before a text's start.
    """
    ngrams = words
    yield ngrams
    for _ in range(max_n - 1):
        ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_GAMMA + words)
        yield ngrams
