"""Entropy balancing: find sampling rates as close to 1 as possible that bring document groups to their target sizes.

Minimizing the relative entropy ``sum(size * (rate * log(rate) - rate + 1))`` under one linear constraint per group
gives ``rate = exp(tilt)``, subject to a cap, where ``tilt`` is the sum of the Lagrange multipliers of a document's
groups (Hainmueller, "Entropy balancing for causal effects", 2012). The multipliers minimize the convex dual. Each
Newton iteration aggregates the dual's value, gradient and sparse Hessian in one Spark job, and only these aggregates
are collected to the driver.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    when,
)

# Maps column -> value -> target total size of the documents with that value. Values are compared as strings.
Targets = Mapping[str, Mapping[str | None, float]]

# Upper limit on both the number of groups and the number of group pairs that share documents.
MAX_CONSTRAINTS = 1_000_000

MAX_ITERATIONS = 100
TOLERANCE = 1e-10

# The dual is linear where a rate is capped. Retain this fraction of the curvature to keep Newton steps finite.
CAPPED_CURVATURE = 1e-3


class _DualState(NamedTuple):
    """The dual evaluated at one point. The Hessian is in COO format: ``curvature[i]`` at ``(rows[i], columns[i])``."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def fit_sampling_rates(
    cells_df: DataFrame, targets: Targets, max_rate: float
) -> DataFrame:
    """Fit a sampling ``rate`` for each ``cell``.

    ``cells_df`` should be materialized and contain ``cell``, a struct with one field per column in ``targets``, and
    ``size``. Values without a target are unconstrained. Raises ``ValueError`` if the targets are infeasible with rates
    up to ``max_rate``.
    """
    target_sizes = np.array(
        [size for sizes in targets.values() for size in sizes.values()], float
    )
    if len(target_sizes) > MAX_CONSTRAINTS:
        raise ValueError(f"There are more than {MAX_CONSTRAINTS} targets")
    multipliers = np.zeros(len(target_sizes))
    step_size = 1.0
    dual = _evaluate_dual(cells_df, targets, multipliers, target_sizes, max_rate)
    group_sizes = (dual.gradient + target_sizes) / min(max_rate, 1)
    if np.any(target_sizes < 0) or np.any(
        target_sizes > max_rate * group_sizes * (1 + TOLERANCE)
    ):
        raise ValueError(
            f"A target is not between 0 and {max_rate} times the size of its group"
        )

    for _ in range(MAX_ITERATIONS):
        if np.all(np.abs(dual.gradient) <= TOLERANCE * np.maximum(target_sizes, 1)):
            return _apply_multipliers(cells_df, targets, multipliers, max_rate).select(
                "cell", F.round("rate", 9).alias("rate")
            )
        # Apply the step to exp(multiplier), in which the constraints are nearly linear, and halve it if it is rejected.
        trial_multipliers = multipliers + np.log1p(
            step_size * np.clip(_solve_newton_step(dual), -0.999, 999)
        )
        trial_dual = _evaluate_dual(
            cells_df, targets, trial_multipliers, target_sizes, max_rate
        )
        if trial_dual.value <= dual.value + 1e-12 * group_sizes.sum():
            multipliers = trial_multipliers
            dual = trial_dual
            step_size = 1.0
        else:
            step_size /= 2
    raise ValueError("The targets contradict each other")


def _apply_multipliers(
    cells_df: DataFrame, targets: Targets, multipliers: np.ndarray, max_rate: float
) -> DataFrame:
    """Add ``constraints`` (an array of constraint ids), ``tilt`` and ``rate`` columns to the cells."""
    offset = 0
    for i, (column, sizes) in enumerate(targets.items()):
        constraint_ids = offset + np.arange(len(sizes))
        offset += len(sizes)
        column_names = [f"value{i}", f"number{i}", f"multiplier{i}"]
        table = pa.table(
            [
                pa.array(list(sizes), pa.string()),
                constraint_ids,
                multipliers[constraint_ids],
            ],
            column_names,
        )
        constraints_df = broadcast(cells_df.sparkSession.createDataFrame(table))
        cells_df = cells_df.join(
            constraints_df, col("cell")[column].eqNullSafe(col(column_names[0])), "left"
        )
    column_indices = range(len(targets))
    tilt = sum((coalesce(f"multiplier{i}", lit(0.0)) for i in column_indices), lit(0.0))
    return cells_df.select(
        "cell",
        "size",
        array_compact(array(*[f"number{i}" for i in column_indices])).alias(
            "constraints"
        ),
        tilt.alias("tilt"),
        least(exp(tilt), lit(float(max_rate))).alias("rate"),
    )


def _evaluate_dual(
    cells_df: DataFrame,
    targets: Targets,
    multipliers: np.ndarray,
    target_sizes: np.ndarray,
    max_rate: float,
) -> _DualState:
    sampled_size = col("size") * col("rate")
    excess_tilt = greatest(col("tilt") - math.log(max_rate), lit(0.0))
    entries_df = (
        _apply_multipliers(cells_df, targets, multipliers, max_rate)
        .withColumn("row", explode("constraints"))
        .withColumn("column", explode("constraints"))
        .groupBy("row", "column")
        .agg(
            F.sum(sampled_size * (1 + excess_tilt) / F.size("constraints")).alias(
                "potential"
            ),
            F.sum(sampled_size).alias("achieved"),
            F.sum(
                sampled_size * when(excess_tilt > 0, CAPPED_CURVATURE).otherwise(1.0)
            ).alias("curvature"),
        )
    )
    sums = (
        entries_df.limit(MAX_CONSTRAINTS + 1)
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    if len(sums) > MAX_CONSTRAINTS:
        raise ValueError(f"More than {MAX_CONSTRAINTS} pairs of groups share documents")
    rows, columns, potential, achieved, curvature = (
        column.to_numpy() for column in sums.columns
    )
    is_diagonal = rows == columns
    gradient = (
        np.bincount(rows, achieved * is_diagonal, len(target_sizes)) - target_sizes
    )
    return _DualState(
        potential[is_diagonal].sum() - multipliers @ target_sizes,
        gradient,
        rows,
        columns,
        curvature,
    )


def _solve_newton_step(dual: _DualState) -> np.ndarray:
    """Solve ``Hessian @ step = -gradient`` with the preconditioned conjugate gradient method.

    A small multiple of the diagonal is added as regularization, because target columns that each cover all documents
    make the Hessian singular.
    """
    num_constraints = len(dual.gradient)
    diagonal = (
        np.bincount(
            dual.rows, dual.curvature * (dual.rows == dual.columns), num_constraints
        )
        + 1e-30
    )
    step = np.zeros(num_constraints)
    residual = -dual.gradient
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * num_constraints):
        if error <= 1e-20 * initial_error:
            break
        matvec = (
            np.bincount(
                dual.rows, dual.curvature * direction[dual.columns], num_constraints
            )
            + 1e-12 * diagonal * direction
        )
        alpha = error / (direction @ matvec)
        step = step + alpha * direction
        residual = residual - alpha * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return step
