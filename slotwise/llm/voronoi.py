"""Voronoi partitioning and similarity join for one region of the Jaccard metric space.

A region is an Arrow table of ``node``, ``copies``, ``side`` and sorted ``shingles``. Pivots
partition it into Voronoi cells. By the triangle inequality, a member can match one in another cell
only if that cell's pivot is at most twice the join radius farther away than its own. Such members
form the cell's window. Each cell and each pair of adjacent windows becomes a child region, so every
pair of members is evaluated exactly once (Jacox and Samet, "Metric space similarity joins", 2008).

Two optimizations handle dense clusters. Members within half the radius of a pivot all match each
other, so they form a clique without pairwise comparison. Skewed cells are subpartitioned by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slotwise.llm.arrays import (
    flatten_lists,
    expand_group_indices,
    counts_to_offsets,
    run_lengths,
    run_starts,
    mix64,
)
from slotwise.operators.components import label_components
from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A region is a self-join (BOTH), a two-sided join (LEFT and RIGHT) or a clique.
BOTH, LEFT, RIGHT, CLIQUE = range(4)

PIVOT_SAMPLE_SIZE = 32
_MAX_PIVOTS = 8

# Floating-point tolerance. It may widen a window or shrink a clique, but never the reverse.
_EPSILON = 1e-9

_COLUMNS_PER_PRODUCT = 8192

LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "partner": pa.int64(), "links": pa.int64()}
)


class Cells(NamedTuple):
    """The pivots and the number of hash buckets for each pivot's two member groups.

    The groups are left and right in a two-sided join, otherwise outside and inside the clique.
    """

    pivots: list[np.ndarray]
    slices: np.ndarray


def join_region(
    members: pa.Table, threshold: Fraction, leaf_docs: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``node``, a ``partner`` in its component and a partial ``links`` count.

    Pairwise comparison runs only on cells and windows with at most ``leaf_docs`` members.
    """
    sides = members["side"].to_numpy()
    if len(members) < 2 or set(sides) in ({LEFT}, {RIGHT}):
        return
    if sides[0] == CLIQUE:
        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        yield pa.record_batch(
            [nodes, np.full_like(nodes, nodes[0]), copies.sum() - copies], LINKS_SCHEMA
        )
    elif depth and len(members) <= leaf_docs:
        yield _compare(members, threshold)
    else:
        sample = members.take(
            np.argsort(_deterministic_random(members, -depth - 1))[:PIVOT_SAMPLE_SIZE]
        )
        cells = choose_cells(sample, threshold)
        rows, child_ids, sides = split_region(members, cells, threshold, depth)
        for child_id in np.unique(child_ids):
            mask = child_ids == child_id
            child = (
                members.drop(["side"])
                .take(rows[mask])
                .append_column("side", [sides[mask]])
            )
            yield from join_region(child, threshold, leaf_docs, depth + 1)


def choose_cells(
    sample: pa.Table, threshold: Fraction, shrink_factor: int = 2
) -> Cells:
    """Choose one pivot per cluster in the sample, made of the shingles most of its members share.

    Cells are subpartitioned so any two are about ``shrink_factor`` times smaller than the region.
    """
    pivots = []
    unassigned = np.ones(len(sample), bool)
    while unassigned.any() and len(pivots) < _MAX_PIVOTS:
        seed, _ = flatten_lists(sample["shingles"].slice(unassigned.argmax(), 1))
        in_cluster = unassigned & (
            compute_jaccard_distances(sample, seed) <= float(2 * (1 - threshold))
        )
        unassigned &= ~in_cluster
        if in_cluster.sum() > 1 or not pivots:
            shingles, _ = flatten_lists(sample["shingles"].filter(in_cluster))
            shingles, doc_freqs = np.unique(shingles, return_counts=True)
            majority = shingles[2 * doc_freqs > in_cluster.sum()]
            pivots.append(majority if len(majority) else seed)
    _, groups = _assign_cells(sample, pivots, threshold)
    shares = np.bincount(groups, minlength=2 * len(pivots)) / len(sample)
    return Cells(
        pivots, np.maximum(np.ceil(2 * shrink_factor * shares), 1).astype(np.int64)
    )


def split_region(
    members: pa.Table, cells: Cells, threshold: Fraction, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replicate members to child regions, returning each replica's row index, region and side.

    Each member is assigned independently, so a region can be processed in arbitrary batches.
    """
    distances, groups = _assign_cells(members, cells.pivots, threshold)
    first_cell = counts_to_offsets(cells.slices)[groups]
    assigned_cells = (
        first_cell + _deterministic_random(members, depth) % cells.slices[groups]
    )
    cell_groups, _ = expand_group_indices(cells.slices)

    extra_distance = distances - distances.min(axis=1, keepdims=True)
    in_window = (extra_distance <= float(2 * (1 - threshold)) + _EPSILON)[
        :, cell_groups // 2
    ]
    if _is_two_sided(members):
        clique = np.array([], np.int64)
        in_window &= cell_groups % 2 != groups[:, None] % 2
    else:
        clique = np.flatnonzero(groups % 2)
        in_window[clique] &= cell_groups != groups[clique, None]

    rows, dst_cell = np.nonzero(in_window)
    src_cell = assigned_cells[rows]
    child_ids = np.minimum(src_cell, dst_cell) * len(cell_groups) + np.maximum(
        src_cell, dst_cell
    )
    sides = np.select([src_cell < dst_cell, src_cell > dst_cell], [LEFT, RIGHT], BOTH)
    return (
        np.r_[rows, clique],
        np.r_[child_ids, first_cell[clique] * (len(cell_groups) + 1)],
        np.r_[sides, np.full(len(clique), CLIQUE)].astype(np.int32),
    )


def compute_jaccard_distances(members: pa.Table, pivot: np.ndarray) -> np.ndarray:
    """Return each member's Jaccard distance to the sorted set ``pivot``."""
    shingles, offsets = flatten_lists(members["shingles"])
    in_pivot = pivot.take(np.searchsorted(pivot, shingles), mode="clip") == shingles
    intersection = np.diff(counts_to_offsets(in_pivot)[offsets])
    return 1 - intersection / (np.diff(offsets) + len(pivot) - intersection)


def _assign_cells(
    members: pa.Table, pivots: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's pivot distances and group (2 * nearest pivot + side or clique flag)."""
    distances = np.column_stack(
        [compute_jaccard_distances(members, pivot) for pivot in pivots]
    )
    if _is_two_sided(members):
        group_flag = members["side"].to_numpy() == RIGHT
    else:
        min_distance = distances.min(axis=1)
        group_flag = (min_distance == 0) | (
            min_distance <= float(1 - threshold) / 2 - _EPSILON
        )
    return distances, 2 * distances.argmin(axis=1) + group_flag


def _compare(members: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Compare all pairs in a small region using exact counts from its incidence matrix product."""
    shingles, offsets = flatten_lists(members["shingles"])
    sizes = np.diff(offsets)
    sort_order = np.argsort(shingles, kind="stable")
    doc_freqs = run_lengths(shingles[sort_order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[sort_order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns, _ = expand_group_indices(doc_freqs[doc_freqs > 1])

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    block_ids, columns = np.divmod(columns, _COLUMNS_PER_PRODUCT)
    block_starts = run_starts(block_ids)
    for row, column in zip(
        np.split(rows, block_starts)[1:], np.split(columns, block_starts)[1:]
    ):
        incidence = np.zeros((len(sizes), column[-1] + 1), np.float32)
        incidence[row, column] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)

    union = sizes[:, None] + sizes - intersection
    is_match = intersection * threshold.denominator >= union * threshold.numerator
    exclusion_key = members["side" if _is_two_sided(members) else "node"].to_numpy()
    is_match &= exclusion_key[:, None] != exclusion_key
    nodes = members["node"].to_numpy()
    link_counts = is_match @ members["copies"].to_numpy()
    partners = nodes[label_components(*np.nonzero(is_match), len(nodes))]
    return pa.record_batch([nodes, partners, link_counts], LINKS_SCHEMA).filter(
        link_counts > 0
    )


def _is_two_sided(members: pa.Table) -> bool:
    return members["side"][0].as_py() in (LEFT, RIGHT)


def _deterministic_random(members: pa.Table, seed: int) -> np.ndarray:
    """Return a reproducible pseudorandom number per member by hashing its node ID with ``seed``."""
    node_hashes = mix64(members["node"].to_numpy().view(np.uint64))
    return mix64((node_hashes.view(np.int64) + seed).view(np.uint64)).view(np.int64)
