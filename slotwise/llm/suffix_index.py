"""Per-shard text index: suffix array, Burrows-Wheeler transform (BWT) and LCP array.

LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), with values capped at a threshold.
"""

from __future__ import annotations

import numpy as np

from slotwise.llm.arrays import expand_group_indices, run_starts
from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A symbol is a byte value plus one, or 0 for end of text. Seven 9-bit symbols fit in a sort key.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def sum_weights_by_window(
    text: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, sum ``weights`` over positions starting the same ``window_size`` bytes."""
    suffix_array = build_suffix_array(text, window_size)
    lcp = build_lcp_array(burrows_wheeler_transform(text, suffix_array), window_size)
    # Skip the empty suffix, which sorts first and does not start a window.
    suffix_array = suffix_array[1:]
    interval_idx = np.cumsum(lcp[1:] < window_size)
    totals = np.empty(len(text), np.int64)
    totals[suffix_array] = np.bincount(interval_idx, weights[suffix_array])[
        interval_idx
    ]
    return totals


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array, including the empty suffix, sorted on at least ``depth`` bytes.

    Uses prefix doubling: each pass doubles the sorted depth and re-sorts only the tied suffixes.
    """
    n_suffixes = len(text) + 1
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)]
    )
    keys = np.zeros(n_suffixes, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | symbols[offset : offset + n_suffixes]

    suffix_array = np.empty(n_suffixes, np.int64)
    rank = np.empty(n_suffixes, np.int64)
    positions = suffixes = np.arange(n_suffixes)
    sorted_depth = _SYMBOLS_PER_KEY
    sort_order = np.argsort(keys)
    while True:
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[positions] = suffixes
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if sorted_depth >= depth or not is_tied.any():
            return suffix_array
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_boundary[:-1]
        )
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = group_ranks[is_tied] * n_suffixes + rank[suffixes + sorted_depth]
        # The keys are out of order only within ties, so a merge-based sort is efficient.
        sorted_depth = 2 * sorted_depth
        sort_order = np.argsort(keys, kind="stable")


def burrows_wheeler_transform(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the symbol preceding each sorted suffix, using the end marker for the full text."""
    return np.concatenate([np.zeros(1, np.uint16), text.astype(np.uint16) + 1])[
        suffix_array
    ]


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``max_lcp``.

    Level k holds the suffix array intervals of k-byte strings. Prepending a symbol gives the
    intervals for k + 1 bytes; if one ends at an unvisited boundary, the LCP there is k. Only those
    intervals advance to the next level, so each boundary is visited once. Intervals are scanned by
    runs of equal symbols, which is efficient because repetitive text has few BWT runs.
    """
    n_suffixes = len(bwt)
    starts = run_starts(bwt)
    ends = np.r_[starts[1:], n_suffixes]
    run_ids = np.repeat(np.arange(len(starts)), ends - starts)

    # The LF mapping (one backward step) shifts all suffixes in a run by the same offset.
    by_symbol = np.argsort(bwt[starts], kind="stable")
    lf_shift = np.empty_like(starts)
    lf_shift[by_symbol] = np.cumsum((ends - starts)[by_symbol]) - ends[by_symbol]

    # Link runs of the same symbol to identify each symbol's first and last run in an interval.
    same_symbol = np.flatnonzero(np.diff(bwt[starts[by_symbol]]) == 0)
    prev_run = np.full_like(starts, -1)
    next_run = np.full_like(starts, len(starts))
    prev_run[by_symbol[same_symbol + 1]], next_run[by_symbol[same_symbol]] = (
        by_symbol[same_symbol],
        by_symbol[same_symbol + 1],
    )

    lcp = np.full(n_suffixes + 1, max_lcp, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([n_suffixes])
    for level in range(max_lcp):
        first_run = run_ids[low]
        last_run = run_ids[high - 1]
        interval_idx, run_offset = expand_group_indices(last_run - first_run + 1)
        runs = first_run[interval_idx] + run_offset
        first_idx = np.flatnonzero(prev_run[runs] < runs - run_offset)
        last_idx = np.flatnonzero(next_run[runs] > last_run[interval_idx])
        # The new intervals are disjoint, so sorting both bounds independently pairs them up.
        low = np.sort(
            np.maximum(starts[runs[first_idx]], low[interval_idx[first_idx]])
            + lf_shift[runs[first_idx]]
        )
        high = np.sort(
            np.minimum(ends[runs[last_idx]], high[interval_idx[last_idx]])
            + lf_shift[runs[last_idx]]
        )
        is_unvisited = lcp[high] == max_lcp
        low, high = low[is_unvisited], high[is_unvisited]
        if not len(high):
            break
        lcp[high] = level
    return lcp[:n_suffixes]
