"""Raking (matrix scaling): scale a table's rows and columns to match given marginal totals."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-12
MAX_PASSES = 200

# Maximum change in the log of a column's scaling factor per Newton step.
_MAX_STEP = 3.0


def rake(
    df: DataFrame, group_col: str, column_totals: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Fit one table per group. Each row needs a ``row_total`` and an array of positive ``seeds``, one per column.

    Adds ``fitted``: the seeds multiplied by a row factor and a column factor, such that each row sums to its total
    and each column to its entry in ``column_totals``. A group's row totals and column totals must have equal sums.

    There can be many rows, but the columns are a short, fixed list. Row factors follow directly from the column
    factors, so only the latter are solved for. Iterative proportional fitting can take thousands of passes over the
    data. Newton's method needs only a few, each an aggregation whose size depends only on the number of columns.
    """
    solvers = {
        name: _Search(np.array(totals, dtype=float))
        for name, totals in column_totals.items()
    }
    for _ in range(MAX_PASSES):
        fitted_df = _apply_scaling_factors(
            df,
            group_col,
            {name: np.exp(solver.trial).tolist() for name, solver in solvers.items()},
        )
        converged = [
            solvers[name].advance(sums)
            for name, sums in _collect_group_sums(fitted_df, group_col).items()
        ]
        if all(converged):
            return fitted_df.drop("_factors", "_weighted", "_row_sum")
    raise ArithmeticError(
        f"raking didn't converge in {MAX_PASSES} passes; do the row and column totals agree?"
    )


def _apply_scaling_factors(
    df: DataFrame, group_col: str, factors: dict[str, list[float]]
) -> DataFrame:
    group_factors = F.from_json(
        F.lit(json.dumps(factors)), "map<string, array<double>>"
    )[F.col(group_col)]
    return (
        df.withColumn("_factors", group_factors)
        .withColumn(
            "_weighted",
            F.expr("zip_with(seeds, _factors, (seed, factor) -> seed * factor)"),
        )
        .withColumn(
            "_row_sum",
            F.expr("aggregate(_weighted, double(0), (total, cell) -> total + cell)"),
        )
        .withColumn(
            "fitted",
            F.expr("transform(_weighted, cell -> cell * row_total / _row_sum)"),
        )
    )


def _collect_group_sums(fitted_df: DataFrame, group_col: str) -> dict[str, np.ndarray]:
    """Collect each group's row term of the objective, column sums, and cross products for the Hessian."""
    cross_products = "flatten(transform(fitted, cell -> transform(fitted, other -> cell * other / row_total)))"
    terms = F.expr(f"concat(array(row_total * ln(_row_sum)), fitted, {cross_products})")
    sums: dict[str, list[float]] = {}
    for name, _, value in sorted(
        fitted_df.select(group_col, F.posexplode(terms))
        .groupBy(group_col, "pos")
        .sum("col")
        .collect()
    ):
        sums.setdefault(name, []).append(value)
    return {name: np.array(values) for name, values in sums.items()}


@dataclass
class _Search:
    """Damped Newton solver for the logs of one table's column factors. The objective is convex in these logs."""

    totals: np.ndarray

    def __post_init__(self):
        self.trial = self._best = np.zeros(len(self.totals))
        self._best_objective = np.inf

    def advance(self, sums: np.ndarray) -> bool:
        """Given the sums evaluated at ``trial``, return True if converged; otherwise update ``trial``."""
        num_cols = len(self.totals)
        column_sums = sums[1 : num_cols + 1]
        cross_products = sums[num_cols + 1 :].reshape(num_cols, num_cols)
        residual = self.totals * (column_sums.sum() / self.totals.sum()) - column_sums
        if np.all(np.abs(residual) <= TOLERANCE * self.totals):
            return True
        objective = (sums[0] - self.totals @ self.trial) / self.totals.sum()
        if objective > self._best_objective + TOLERANCE:
            self.trial = (self.trial + self._best) / 2
            return False
        if np.isinf(self._best_objective):
            # The seeds may be off by orders of magnitude, which proportional column scaling corrects in one step.
            step = np.log(self.totals / column_sums)
        else:
            step = self._newton_step(np.diag(column_sums) - cross_products, residual)
        self._best, self._best_objective = self.trial, objective
        self.trial = self.trial + step
        return False

    def _newton_step(self, hessian: np.ndarray, residual: np.ndarray) -> np.ndarray:
        # Scaling all columns equally has no effect, so fix the factor of the column with the largest total.
        free_mask = np.arange(len(self.totals)) != self.totals.argmax()
        step = np.zeros(len(self.totals))
        step[free_mask] = np.linalg.solve(
            hessian[np.ix_(free_mask, free_mask)], residual[free_mask]
        )
        return step * _MAX_STEP / max(_MAX_STEP, np.abs(step).max())
