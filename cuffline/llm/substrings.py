"""Exact substring deduplication using seed-and-extend.

Winnowing selects the minimum-hash n-gram of every word window as its anchor (Schleimer, Wilkerson
and Aiken, 2003). Identical windows select the same n-gram, so every repeat contains a shared anchor.
Only anchors that occur more than once become seeds. Seeds are shuffled by anchor along with their
context words, then extended left and right in bulk by refining equivalence classes, which avoids
pairwise comparisons. Overlapping or adjacent extensions are merged into maximal repeats.

Hashes are only used to select and partition seeds. Matches are verified on the words themselves.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuffline.llm import arrays
from cuffline.llm.batches import (
    Columns,
    WordBatch,
    arrow_schema,
    slice_batches,
    split_words,
)
from cuffline.llm.blocks import (
    COUNT_REQUEST_SCHEMA,
    Blocks,
    aggregate_count_requests,
    build_count_requests,
    read_totals,
)
from cuffline.llm.corpus import select_texts

SEED_SCHEMA = "anchor long, lead int, context string, positions array<int>"
MATCH_SCHEMA = "block long, positions array<int>, before int, after int"
CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>, kept_text string"
)
CROWDED_SEEDS = 4096
SEEDS_PER_BATCH = 16_384


class _WindowConfig(NamedTuple):
    window: int
    anchor: int
    crowded_from: int

    @property
    def reach(self) -> int:
        """Number of words in a window that lie outside its anchor."""
        return self.window - self.anchor


class _Anchors(NamedTuple):
    """The hash and position of each anchor n-gram, and the run of windows that selected it."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove duplicated passages from each text, returning CLEANED_SCHEMA rows.

    A word is removed if it lies in a run of `window_words` words that also occurs at another
    position in the same or any other document. All occurrences are removed, and matching runs
    against the original input. `repeats` lists the maximal removed ranges as zero-based, half-open
    word positions, and `kept_text` holds the remaining words joined by single spaces.
    `anchor_words` only affects performance.

    A null text has no words, and no words are removed from a text shorter than the window. Texts
    are never truncated. Ids are only passed through, so duplicate rows match each other's windows.
    """
    if min(window_words, anchor_words) < 1:
        raise ValueError("windows and anchors need at least one word")
    shape = _WindowConfig(window_words, min(anchor_words, window_words), CROWDED_SEEDS)
    blocks = Blocks.store(select_texts(docs))
    shards = blocks.shards(keys_per_word=2 / (shape.reach + 2))
    anchor_counts = aggregate_count_requests(
        blocks.map(
            partial(_request_anchor_counts, shape=shape, shards=shards),
            COUNT_REQUEST_SCHEMA,
        )
    )

    build_seeds = partial(_build_seeds, shape=shape, fields=arrow_schema(SEED_SCHEMA))
    matches = (
        blocks.map_with(anchor_counts, build_seeds, f"block long, {SEED_SCHEMA}")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_extend_seed_batches, shape=shape), MATCH_SCHEMA)
    )
    return blocks.map_with(matches, _remove_matches, CLEANED_SCHEMA)


def _winnow(words: WordBatch, shape: _WindowConfig) -> _Anchors:
    ngram_hashes = arrays.hash_ngrams(words.hashes(), shape.anchor)
    min_hashes = ngram_hashes
    min_positions = np.arange(len(ngram_hashes), dtype=np.int32)
    width = 1
    while width <= shape.reach:
        step = min(width, shape.reach + 1 - width)
        min_positions = np.where(
            min_hashes[step:] < min_hashes[:-step],
            min_positions[step:],
            min_positions[:-step],
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width += step
    window_starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - shape.window + 1, 0)
    )
    positions = min_positions[window_starts]
    run_starts = np.flatnonzero(arrays.run_start_mask(positions))
    n_windows = np.diff(run_starts, append=len(window_starts))
    return _Anchors(
        ngram_hashes[positions[run_starts]],
        positions[run_starts],
        window_starts[run_starts],
        n_windows,
    )


def _anchor_keys(anchors: _Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each anchor's index into them.

    Minimum hashes are skewed toward small values, so they are rehashed to distribute them evenly.
    """
    return np.unique(arrays.mix64(anchors.hashes), return_inverse=True)


def _request_anchor_counts(
    batch: pa.RecordBatch, shape: _WindowConfig, shards: int
) -> Columns:
    keys, key_indices = _anchor_keys(_winnow(split_words(batch["text"]), shape))
    return build_count_requests(keys, np.bincount(key_indices)[None], shards)


def _build_seeds(
    batch: pa.RecordBatch, answers: pa.Table, shape: _WindowConfig, fields: pa.Schema
) -> Columns:
    """Build seeds from repeated anchors, with their windows' words and the anchor's offset (`lead`).

    A hot anchor would overload one task. To avoid this skew, each of its windows becomes a separate
    seed, partitioned by the hash of the whole window.
    """
    words = split_words(batch["text"])
    anchors = _winnow(words, shape)
    keys, key_indices = _anchor_keys(anchors)
    anchor_counts = read_totals(answers, 1)[0][key_indices]
    is_hot_anchor = anchor_counts > shape.crowded_from
    n_seeds = np.where(is_hot_anchor, anchors.n_windows, anchor_counts > 1)

    anchor_idx = np.repeat(np.arange(len(anchor_counts)), n_seeds)
    starts = arrays.concat_ranges(anchors.first_windows, n_seeds)
    lengths = (
        np.where(is_hot_anchor, 1, anchors.n_windows)[anchor_idx] + shape.window - 1
    )
    positions = anchors.positions[anchor_idx]
    shuffle_keys = keys[key_indices[anchor_idx]]
    is_hot_seed = is_hot_anchor[anchor_idx]
    if is_hot_seed.any():
        shuffle_keys[is_hot_seed] = arrays.hash_ngrams(words.hashes(), shape.window)[
            starts[is_hot_seed]
        ]

    order = np.argsort(shuffle_keys, kind="stable")
    tables = [fields.empty_table()]
    for indices in np.split(order, range(SEEDS_PER_BATCH, len(order), SEEDS_PER_BATCH)):
        spans = arrays.concat_ranges(starts[indices], lengths[indices])
        seeds = {
            "anchor": shuffle_keys[indices].view(np.int64),
            "lead": positions[indices] - starts[indices],
            "context": _join_words(
                words, spans, arrays.lengths_to_offsets(lengths[indices])
            ),
            "position": positions[indices],
        }
        grouped = pa.table(seeds).group_by(fields.names[:-1], use_threads=False)
        tables.append(
            grouped.aggregate([("position", "list")]).rename_columns(fields.names)
        )
    return dict(
        zip(
            fields.names,
            pa.concat_tables(table.cast(fields) for table in tables).columns,
        )
    )


def _extend_seed_batches(
    batches: Iterator[pa.RecordBatch], shape: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Extend seeds sorted by anchor, carrying each slice's last group over to the next slice.

    The carryover is capped at `crowded_from` rows. Only a group of identical windows can exceed
    that, and any one of them is enough to detect a match.
    """
    carryover = None
    for seeds in slice_batches(batches, "context"):
        seeds = seeds if carryover is None else pa.concat_batches([carryover, seeds])
        anchors = seeds["anchor"].to_numpy()
        last_group_start = np.searchsorted(anchors, anchors[-1])
        carryover = seeds.slice(
            max(last_group_start, len(anchors) - shape.crowded_from)
        )
        yield _extend_seeds(seeds, shape)


def _extend_seeds(seeds: pa.RecordBatch, shape: _WindowConfig) -> pa.RecordBatch:
    """Compute how far each seed's repeated windows extend `before` and `after` its anchor's start."""
    words = split_words(seeds["context"])
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    anchor_starts = starts + seeds["lead"].to_numpy()
    occurrences = seeds["positions"].value_lengths().to_numpy()

    def refine_classes(classes: np.ndarray, step: int) -> np.ndarray:
        positions = anchor_starts + step
        codes = np.where(
            (positions >= starts) & (positions < ends),
            words.codes.take(positions, mode="clip") + 1,
            0,
        )
        return pd.factorize(classes * (len(words.vocabulary) + 1) + codes)[0]

    anchor_classes, _ = pd.factorize(seeds["anchor"].to_numpy())
    for step in range(shape.anchor):
        anchor_classes = refine_classes(anchor_classes, step)
    left_refinements = [anchor_classes]
    right_refinements = [anchor_classes]
    for step in range(shape.reach):
        left_refinements.append(refine_classes(left_refinements[-1], -1 - step))
        right_refinements.append(
            refine_classes(right_refinements[-1], shape.anchor + step)
        )

    before, after = np.zeros((2, seeds.num_rows), np.int32)
    for n_left, (left_classes, right_classes) in enumerate(
        zip(left_refinements, reversed(right_refinements))
    ):
        window_classes, _ = pd.factorize(left_classes * seeds.num_rows + right_classes)
        in_bounds = (anchor_starts - n_left >= starts) & (
            anchor_starts - n_left + shape.window <= ends
        )
        is_repeated = in_bounds & (
            np.bincount(window_classes, occurrences)[window_classes] > 1
        )
        before[is_repeated] = n_left
        after[is_repeated & (after == 0)] = shape.window - n_left
    matches = seeds.select(["block", "positions"]).append_column(
        "before", pa.array(before)
    )
    return matches.append_column("after", pa.array(after)).filter(after > 0)


def _remove_matches(batch: pa.RecordBatch, matches: pa.Table) -> Columns:
    words = split_words(batch["text"])
    offsets, positions = arrays.from_lists(matches["positions"].combine_chunks())
    match_indices = arrays.offsets_to_row_indices(offsets)
    n_bins = len(words.codes) + 1
    start_counts = np.bincount(
        positions - matches["before"].to_numpy()[match_indices], minlength=n_bins
    )
    end_counts = np.bincount(
        positions + matches["after"].to_numpy()[match_indices], minlength=n_bins
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    rows = arrays.offsets_to_row_indices(words.offsets)
    run_starts = np.flatnonzero(
        arrays.run_start_mask(is_removed) | arrays.run_start_mask(rows)
    )
    starts = run_starts[is_removed[run_starts]]
    ends = np.append(run_starts, len(is_removed))[1:][is_removed[run_starts]]
    doc_starts = words.offsets[rows[starts]]
    repeats = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    kept_offsets = arrays.lengths_to_offsets(~is_removed)[words.offsets]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.lengths,
        "n_removed": words.lengths - np.diff(kept_offsets),
        "repeats": arrays.to_lists(np.searchsorted(starts, words.offsets), repeats),
        "kept_text": _join_words(words, ~is_removed, kept_offsets),
    }


def _join_words(
    words: WordBatch, selection: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Split the selected words into groups at `offsets` and join each group with spaces."""
    selected_words = words.vocabulary.cast(pa.string()).take(words.codes[selection])
    return pc.binary_join(arrays.to_lists(offsets, selected_words), " ")
