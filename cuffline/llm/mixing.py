"""Document resampling to match target weights for sources, languages or other groups.

Entropy balancing determines each document's sampling rate. Rates are then rounded to whole copies:
within each cell (the documents with the same values in all weighted columns), deterministic
hash-based sampling assigns extra copies until the cell reaches its target word count, to within
half a document.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from cuffline.llm.balancing import fit_sampling_rates
from cuffline.llm.corpus import WORD_PATTERN, salted_join_groups
from cuffline.operators.joins import broadcast_if_small, fits_broadcast, null_safe_join
from cuffline.sources.datasets import create_literal_df
from cuffline.sources.scratch import materialize

TARGET_SCHEMA = "constraint int, column_no int, level string, size long, target double"
MAX_LEVELS = 1_000_000
SAMPLING_BIN_BITS = 12

Level = str | None
# A weight per level, or a function from all levels (sorted by code point, null last) to weights.
Weights = Mapping[Level, float] | Callable[[Sequence[Level]], Sequence[float]]


class Mixture(NamedTuple):
    """A sampling plan and the resampled documents.

    `targets` follows TARGET_SCHEMA, with one row per level of each weighted column. `copies` has
    one row per document: `doc_id`, `cell` (its levels), `size` in words, `rate` and `copies`.
    `documents` is the input with all its columns and one row per sampled copy.
    """

    targets: DataFrame
    copies: DataFrame
    documents: DataFrame


def mix(
    docs: DataFrame,
    weights: Mapping[str, Weights],
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `total_share` times the corpus word count, split by each column's weights.

    No document is sampled more than `max_copies` times. A target that would need more is capped,
    and the excess is redistributed to the other levels. Levels without a weight are excluded.
    Targets for multiple columns are met jointly; ValueError is raised if that is infeasible.

    Null is treated as a regular level. A null or blank text has size 0 and is sampled like the rest
    of its cell; a level with no words is excluded. Texts are never truncated. The sampling hash
    depends only on `seed`, id and text, so runs are reproducible and duplicate rows get the same
    number of copies.
    """
    text = col("text").cast("string")
    cell = array(*[col(column).cast("string") for column in weights])
    sampling_hash = xxhash64(lit(seed), col("doc_id").cast("long"), text)
    doc_sizes = materialize(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            cell.alias("cell"),
            coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
            sampling_hash.alias("ticket"),
        )
    )
    cells = materialize(
        doc_sizes.groupBy("cell").agg(
            F.sum("size").alias("tokens"), count("*").alias("members")
        )
    )
    target_rows = _compute_targets(
        cells, list(weights.values()), total_share, max_copies
    )
    targets = create_literal_df(docs.sparkSession, TARGET_SCHEMA, target_rows)
    target_sizes = np.array([target for *_, target in target_rows])
    rates = materialize(
        fit_sampling_rates(_with_constraints(cells, targets), target_sizes, max_copies)
    )
    sampling_plan = materialize(
        _with_sampling_cutoff(rates.drop("constraints"), doc_sizes)
    )

    def with_copies(df: DataFrame) -> DataFrame:
        has_extra_copy = coalesce(col("ticket") <= col("last_winner"), lit(False))
        return _join_cells(df, sampling_plan).withColumn(
            "copies", floor("rate") + has_extra_copy.cast("long")
        )

    full_rows = docs.select(
        struct("*").alias("row"), cell.alias("cell"), sampling_hash.alias("ticket")
    )
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return Mixture(
        targets,
        with_copies(doc_sizes).select("doc_id", "cell", "size", "rate", "copies"),
        with_copies(full_rows).select("row", explode_copies).select("row.*"),
    )


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_rate: float
) -> list[float]:
    """Allocate `total` by weight, capping each level at `max_rate` times its size."""
    targets = [0.0] * len(sizes)
    weighted_levels = [level for level, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights[level] for level in weighted_levels)
    for level in sorted(
        weighted_levels, key=lambda level: sizes[level] / weights[level]
    ):
        targets[level] = min(
            total * weights[level] / remaining_weight, float(max_rate * sizes[level])
        )
        total = total - targets[level]
        remaining_weight = remaining_weight - weights[level]
    return targets


def _explode_levels(cells: DataFrame) -> DataFrame:
    return cells.select("*", posexplode("cell").alias("column_no", "level"))


def _compute_targets(
    cells: DataFrame, weights: Sequence[Weights], total_share: float, max_rate: float
) -> list[tuple]:
    """Compute the target word count of each level, as rows matching TARGET_SCHEMA."""
    level_totals = (
        _explode_levels(cells)
        .groupBy("column_no", "level")
        .sum("tokens")
        .take(MAX_LEVELS + 1)
    )
    if len(level_totals) > MAX_LEVELS:
        raise ValueError(f"the weighted columns have more than {MAX_LEVELS} values")
    target_rows = []
    for column_no, weight_spec in enumerate(weights):
        size_by_level = {
            level: size
            for level_column_no, level, size in level_totals
            if level_column_no == column_no
        }
        levels = sorted(size_by_level, key=lambda level: (level is None, level))
        sizes = [size_by_level[level] for level in levels]
        level_weights = (
            weight_spec(levels)
            if callable(weight_spec)
            else [weight_spec.get(level, 0) for level in levels]
        )
        target_sizes = allocate_capped_targets(
            sizes, level_weights, total_share * sum(sizes), max_rate
        )
        target_rows += [(column_no, *row) for row in zip(levels, sizes, target_sizes)]
    return [(constraint, *row) for constraint, row in enumerate(target_rows)]


def _with_constraints(cells: DataFrame, targets: DataFrame) -> DataFrame:
    constraint_ids = targets.select("column_no", "level", "constraint")
    return materialize(
        null_safe_join(
            _explode_levels(cells),
            broadcast_if_small(constraint_ids),
            ["column_no", "level"],
        )
        .groupBy(*cells.columns)
        .agg(collect_list("constraint").alias("constraints"))
    )


def _join_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    if fits_broadcast(cells):
        return df.join(broadcast(cells), "cell")
    return salted_join_groups(df, cells, ["cell"], "ticket")


def _with_sampling_cutoff(rates: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each cell's cutoff (`last_winner`): the highest hash that gets an extra copy, if any.

    Documents are selected in ascending order of sampling hash (`ticket`) as long as that brings the
    cell closer to its target word count. Running totals over hash bins locate the bin containing
    the cutoff, so only that bin has to be sorted by hash.
    """
    size = col("size")
    word_budget = col("due")
    preceding_words = col("before")
    binned_docs = doc_sizes.withColumn(
        "bin", shiftright("ticket", 64 - SAMPLING_BIN_BITS)
    )

    def with_running_total(df: DataFrame, order_col: str) -> DataFrame:
        window = Window.partitionBy("cell").orderBy(order_col)
        return df.withColumn("before", F.sum(size).over(window) - size)

    cell_budgets = rates.withColumn("due", col("rate") % 1 * col("tokens"))
    cutoff_bins = materialize(
        with_running_total(
            binned_docs.groupBy("cell", "bin").agg(F.sum(size).alias("size")), "bin"
        )
        .join(cell_budgets, "cell")
        .filter(
            (preceding_words < word_budget) & (word_budget <= preceding_words + size)
        )
        .select(
            "cell",
            "members",
            col("bin").alias("last_bin"),
            (word_budget - preceding_words).alias("due"),
        )
    )
    cutoff_bin_hashes = (
        _join_cells(binned_docs, cutoff_bins)
        .filter(col("bin") == col("last_bin"))
        .groupBy("cell", "due", "ticket")
        .agg(F.sum(size).alias("size"))
    )
    selected_hash = when(preceding_words + size / 2 < word_budget, col("ticket"))
    cutoff_hash = coalesce(F.max(selected_hash), try_subtract(F.min("ticket"), lit(1)))
    cutoffs = (
        with_running_total(cutoff_bin_hashes, "ticket")
        .groupBy("cell")
        .agg(cutoff_hash.alias("last_winner"))
    )
    return rates.join(cutoffs, "cell", "left")
