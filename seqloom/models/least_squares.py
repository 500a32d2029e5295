"""Least-squares linear forecasting from sufficient statistics computed in a single pass.

Predictors are given as a mapping from name to SQL expression. Only a small, fixed number of sums
of products is collected to the driver, which is enough to fit and score any subset of predictors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from seqloom.errors import TrainingError
from seqloom.sources.location import Location

# Relative singular value cutoff below which predictors are treated as collinear.
NOISE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A self-contained linear model in original units, with its predictors' SQL expressions."""

    predictors: Mapping[str, str]
    weights: Mapping[str, float]
    intercept: float

    def forecast(self) -> Column:
        """Return a column expression that computes the forecast for each case."""
        terms = (
            expr(sql) * self.weights[name] for name, sql in self.predictors.items()
        )
        return sum(terms, lit(self.intercept))

    def rounded(self, digits: int = 7) -> LinearModel:
        """Return a rounded copy, dropping digits that vary with the merge order of partial sums."""
        weights = {name: round(weight, digits) for name, weight in self.weights.items()}
        return LinearModel(self.predictors, weights, round(self.intercept, digits))

    def save(self, file: Location) -> None:
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> LinearModel:
        return cls(**file.read_json())


@dataclass(frozen=True)
class CaseSummary:
    """Means and covariance matrix of the predictors and the target, with the target last."""

    predictors: Mapping[str, str]
    cases: int
    means: np.ndarray
    covariance: np.ndarray

    def fit(self, names: Sequence[str] | None = None) -> LinearModel:
        """Fit a least-squares model on the named predictors, or on all of them by default.

        Constant predictors get zero weight, and collinear predictors share their weight.
        """
        names = list(self.predictors if names is None else names)
        indices = self._places(names)
        variances = self.covariance[indices, indices]
        scale = np.where(variances > 0, np.sqrt(np.abs(variances)), np.inf)
        correlation = self.covariance[np.ix_(indices, indices)] / np.outer(scale, scale)
        solution = np.linalg.lstsq(
            correlation, self.covariance[indices, -1] / scale, rcond=NOISE
        )[0]
        weights = solution / scale
        return LinearModel(
            predictors={name: self.predictors[name] for name in names},
            weights=dict(zip(names, weights.tolist())),
            intercept=float(self.means[-1] - weights @ self.means[indices]),
        )

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the summarized cases."""
        error_coefs = np.zeros(len(self.means))
        error_coefs[self._places(model.weights)], error_coefs[-1] = (
            list(model.weights.values()),
            -1,
        )
        bias = error_coefs @ self.means + model.intercept
        return math.sqrt(max(error_coefs @ self.covariance @ error_coefs, 0) + bias**2)

    def _places(self, names: Sequence[str]) -> list[int]:
        return [list(self.predictors).index(name) for name in names]


def summarize_cases(
    cases: DataFrame, predictors: Mapping[str, str]
) -> CaseSummary | None:
    """Compute means and covariances in one pass, or return None if there are no cases.

    Values are shifted by a reference row. This avoids catastrophic cancellation when the spread is
    small relative to the mean, and gives constant columns a variance of exactly zero.
    """
    terms = [expr(sql).cast("double") for sql in (*predictors.values(), "target")]
    reference_row = cases.select(*terms).first()
    if reference_row is None:
        return None
    shifted = [
        lit(1.0),
        *(term - value for term, value in zip(terms, reference_row, strict=True)),
    ]
    rows, columns = np.triu_indices(len(shifted))
    shifted_cases = cases.select(
        *(term.alias(f"x{index}") for index, term in enumerate(shifted))
    )
    sums = shifted_cases.selectExpr(
        *(f"sum(x{i} * x{j})" for i, j in zip(rows, columns))
    ).first()
    moments = np.empty((len(shifted), len(shifted)))
    moments[rows, columns] = moments[columns, rows] = np.array(sums) / sums[0]
    if not np.isfinite(moments).all():
        raise TrainingError("the cases hold values too large to be squared")
    shifted_means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(shifted_means, shifted_means)
    return CaseSummary(
        predictors, int(sums[0]), shifted_means + reference_row, covariance
    )
