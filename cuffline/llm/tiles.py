"""Pairwise set comparison within a tile, a group of nodes small enough for a single task."""

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cuffline.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)

CANDIDATE_SCHEMA = "tile long, node long, component long, seat long, partners binary"
EDGE_SCHEMA = "a long, b long"

# Takes the sketches and two arrays of indices into them; returns a mask of possibly similar pairs.
PruneFn = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def screen_candidates(tile: pa.Table, threshold: Fraction, prune: PruneFn) -> pa.Table:
    """Return the nodes in candidate pairs, each with a bitmap of its candidates' row indices (`seat`).

    Candidate pairs share a bucket, belong to different components and, if the tile has two blocks,
    to different blocks. They are pruned by set size and then by sketch.
    """
    component, block, size = (
        tile[name].to_numpy() for name in ("component", "block", "size")
    )
    candidate_mask = _shared_bucket_mask(tile["buckets"].combine_chunks())
    candidate_mask &= component[:, None] < component
    if (block != block[0]).any():
        candidate_mask &= block[:, None] != block
    size_mask = size[:, None] * threshold.denominator >= size * threshold.numerator
    left, right = np.nonzero(candidate_mask & size_mask & size_mask.T)
    may_match = prune(tile["sketch"].combine_chunks(), left, right)

    adjacency = np.zeros_like(candidate_mask)
    adjacency[left[may_match], right[may_match]] = True
    row_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    bitmaps = [row.tobytes() for row in np.packbits(adjacency[row_indices], axis=1)]
    candidates = tile.select(["tile", "node", "component"]).take(row_indices)
    return candidates.append_column("seat", pa.array(row_indices)).append_column(
        "partners", pa.array(bitmaps, pa.binary())
    )


def verify_candidates(
    tile: pa.Table, sets: Sequence[np.ndarray], threshold: Fraction
) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return edges between components.

    Pairs already connected by earlier edges are skipped, so n near-duplicates take about n
    comparisons.
    """
    bit_indices = tile["seat"].to_numpy()
    components = tile["component"].to_numpy()
    sizes = np.array([len(elements) for elements in sets])
    distances = _SetDistances(sets)
    labels = components.copy()
    for row in np.argsort(components):
        bitmap = np.unpackbits(np.frombuffer(tile["partners"][row].as_py(), np.uint8))
        candidates = np.flatnonzero(bitmap[bit_indices] & (labels != labels[row]))
        if not len(candidates):
            continue
        n_differing = distances.between(row, candidates)
        n_shared = (sizes[row] + sizes[candidates] - n_differing) // 2
        is_similar = (
            n_shared * threshold.denominator
            >= (n_shared + n_differing) * threshold.numerator
        )
        labels[np.isin(labels, labels[candidates[is_similar]])] = labels[row]
    is_relabeled = labels != components
    return pa.table({"a": components[is_relabeled], "b": labels[is_relabeled]})


class _SetDistances:
    """Computes the sizes of symmetric differences between sets.

    Each set is stored as a delta from the majority set (the elements in more than half of the
    tile's sets). This preserves distances and keeps near-duplicates compact.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        universe, counts = np.unique(np.concatenate(sets), return_counts=True)
        majority = universe[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(elements, majority, assume_unique=True) for elements in sets
        ]
        self._lengths = np.array([len(delta) for delta in deltas])
        self._starts = lengths_to_offsets(self._lengths)
        self._edits = np.searchsorted(universe, np.concatenate(deltas))
        self._marked = np.zeros(len(universe), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        delta = self._edits[self._starts[row] : self._starts[row + 1]]
        lengths = self._lengths[other_rows]
        self._marked[delta] = True
        hits = np.flatnonzero(
            self._marked[self._edits[concat_ranges(self._starts[other_rows], lengths)]]
        )
        self._marked[delta] = False
        return (
            len(delta)
            + lengths
            - 2 * np.diff(np.searchsorted(hits, lengths_to_offsets(lengths)))
        )


def _shared_bucket_mask(buckets: pa.ListArray) -> np.ndarray:
    offsets, keys = from_lists(buckets)
    order = np.argsort(keys, kind="stable")
    rows = offsets_to_row_indices(offsets)[order].tolist()
    boundaries = [*np.flatnonzero(run_start_mask(keys[order])).tolist(), len(keys)]
    mask = np.zeros((len(buckets), len(buckets)), bool)
    for members in {
        tuple(rows[start:end]) for start, end in zip(boundaries, boundaries[1:])
    }:
        mask[np.ix_(members, members)] = True
    return mask
