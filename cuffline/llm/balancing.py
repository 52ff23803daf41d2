"""Entropy balancing: find the sampling rates closest to 1 that meet the target token counts.

Minimizing the KL divergence of the mixture from the corpus gives each token the rate exp(sum of its
constraints' Lagrange multipliers), capped at a maximum. The multipliers minimize a convex dual
whose gradient is the expected token counts minus the targets (Hainmueller, "Entropy Balancing for
Causal Effects", 2012). Spark aggregates the dual and its derivatives; the driver holds one
multiplier per constraint and runs the Newton iterations.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cuffline.llm.arrays import from_lists

DUAL_TERMS_SCHEMA = (
    "row int, column int, taken double, curvature double, potential double"
)
MAX_HESSIAN_ENTRIES = 2_000_000
MAX_EVALUATIONS = 200
TOLERANCE = 1e-9
MAX_DESCENT = 8.0
# The dual has zero curvature where rates are capped. A small value keeps Newton steps finite.
FLAT_CURVATURE = 1e-4


class _DualEvaluation(NamedTuple):
    """The dual objective's value, gradient and sparse Hessian for a given set of multipliers."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray


def fit_sampling_rates(
    cells: DataFrame, targets: np.ndarray, max_rate: float
) -> DataFrame:
    """Add a `rate` column so that each constraint's expected token count meets its target.

    `cells` should be materialized. Each row has a `tokens` count and a `constraints` array of
    indices, which must have the same length in every row.
    Raises ValueError if the targets are infeasible with rates capped at `max_rate`.
    """
    is_active = targets > 0
    multipliers = np.where(is_active, 0.0, -np.inf)
    dual = _evaluate_dual(cells, multipliers, targets, max_rate)
    damping = 1.0
    for _ in range(MAX_EVALUATIONS):
        if (np.abs(dual.gradient) <= TOLERANCE * targets).all():
            return _with_rates(cells, multipliers, max_rate)
        # By weak duality, a dual value below this bound means that no feasible mixture exists.
        if (
            dual.value < -targets.sum() * math.log(max_rate) - TOLERANCE
            or damping < TOLERANCE
        ):
            break
        trial_multipliers = (
            multipliers + _damp_step(damping * _newton_step(dual)) * is_active
        )
        trial_dual = _evaluate_dual(cells, trial_multipliers, targets, max_rate)
        if trial_dual.value <= dual.value + 1e-12 * targets.sum():
            multipliers = trial_multipliers
            dual = trial_dual
            damping = 1.0
        else:
            damping /= 4
    raise ValueError(
        "the targets contradict each other or need more copies than are allowed"
    )


def _compute_tilts(
    constraints: pa.Array, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = from_lists(constraints)[1].reshape(len(constraints), -1)
    return indices, multipliers[indices].sum(axis=1)


def _compute_rates(tilts: np.ndarray, max_rate: float) -> np.ndarray:
    return np.minimum(np.exp(np.minimum(tilts, max_rate)), max_rate)


def _with_rates(
    cells: DataFrame, multipliers: np.ndarray, max_rate: float
) -> DataFrame:
    @arrow_udf("double")
    def tilted_rate(constraints: pa.Array) -> pa.Array:
        return pa.array(
            _compute_rates(_compute_tilts(constraints, multipliers)[1], max_rate)
        )

    return cells.withColumn("rate", tilted_rate("constraints"))


def _evaluate_dual(
    cells: DataFrame, multipliers: np.ndarray, targets: np.ndarray, max_rate: float
) -> _DualEvaluation:
    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, tilts = _compute_tilts(batch["constraints"], multipliers)
            expected_tokens = batch["tokens"].to_numpy() * _compute_rates(
                tilts, max_rate
            )
            excess = np.maximum(tilts - math.log(max_rate), 0)
            terms = {
                "taken": expected_tokens,
                "curvature": expected_tokens
                * np.where(excess > TOLERANCE, FLAT_CURVATURE, 1),
                "potential": expected_tokens * (1 + excess) / indices.shape[1] ** 2,
            }
            for row in indices.T:
                for column in indices.T:
                    yield pa.record_batch({"row": row, "column": column, **terms})

    sums = (
        cells.select("constraints", "tokens")
        .mapInArrow(compute_terms, DUAL_TERMS_SCHEMA)
        .groupBy("row", "column")
        .sum("taken", "curvature", "potential")
        .limit(MAX_HESSIAN_ENTRIES + 1)
        .toArrow()
    )
    if sums.num_rows > MAX_HESSIAN_ENTRIES:
        raise ValueError(
            f"more than {MAX_HESSIAN_ENTRIES} pairs of constraints share tokens"
        )
    rows, columns, expected_tokens, curvatures, potential = (
        column.to_numpy() for column in sums.columns
    )
    gradient = (
        np.bincount(rows, expected_tokens * (rows == columns), len(targets)) - targets
    )
    value = potential.sum() - targets[targets > 0] @ multipliers[targets > 0]
    return _DualEvaluation(value, gradient, rows, columns, curvatures)


def _newton_step(dual: _DualEvaluation) -> np.ndarray:
    """Solve Hessian * step = -gradient by conjugate gradients with a Jacobi preconditioner."""
    size = len(dual.gradient)
    diagonal = np.bincount(
        dual.rows, dual.curvatures * (dual.rows == dual.columns), size
    )
    # Constraints on different columns sum to the same total, which makes the Hessian singular.
    ridge = np.where(diagonal > 0, 1e-10 * diagonal, 1.0)
    step, residual = np.zeros(size), -dual.gradient
    direction = residual / (diagonal + ridge)
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(2 * size):
        hessian_product = np.bincount(
            dual.rows, dual.curvatures * direction[dual.columns], size
        )
        hessian_product += ridge * direction
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned_residual = residual / (diagonal + ridge)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned_residual
        if norm_sq <= 1e-12 * initial_norm_sq:
            break
        direction = preconditioned_residual + norm_sq / prev_norm_sq * direction
    return step


def _damp_step(step: np.ndarray) -> np.ndarray:
    """Damp a step s to scale rates by 1 + s, as Newton's model assumes; exp(s) would overshoot."""
    return np.log1p(np.maximum(step, math.expm1(-MAX_DESCENT)))
