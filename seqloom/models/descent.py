"""Train a linear forecasting model with the conjugate gradient method.

Each epoch is one aggregation over the cases. It computes the loss along the search direction,
which determines the optimal step size, the resulting errors and the next direction. There is no
learning rate to tune, and training converges in about as many epochs as there are weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, expr, struct

from seqloom.models.cases import build_forecast_cases
from seqloom.operators.scaling import moment_aggregates
from seqloom.session import cached, run_concurrently
from seqloom.sources.location import Location

# Convergence threshold for the squared gradient norm, relative to the mean squared error.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class EpochCheckpoint:
    """State needed to resume training after an epoch. The first weight is the intercept."""

    epoch: int
    weights: list[float]
    training_rmse: float | None
    validation_rmse: float | None
    direction: list[float] | None = None
    standardizer: list[list[float]] | None = None

    @property
    def converged(self) -> bool:
        return self.direction is None


class _CaseSplits(NamedTuple):
    training: DataFrame
    validation: DataFrame

    def measure(self, *derived_cols: str, **aggregates: Column) -> list[Row | None]:
        """Add ``derived_cols`` and aggregate each split. An empty split yields None."""
        agg_exprs = [
            count("*").alias("cases"),
            *(c.alias(name) for name, c in aggregates.items()),
        ]
        actions = [
            cases.selectExpr("*", *derived_cols).agg(*agg_exprs).first for cases in self
        ]
        rows = run_concurrently(self.training.sparkSession, actions)
        return [row if row["cases"] else None for row in rows]


def train_by_epochs(
    training: DataFrame,
    validation: DataFrame,
    predictors: Sequence[str],
    folder: Location,
    max_epochs: int = 100,
) -> list[EpochCheckpoint]:
    """Train on cases built from the ``training`` examples, tracking RMSE on ``validation``.

    Each epoch is checkpointed to ``folder``, and later calls resume from the latest checkpoint.
    Examples are cached in array form, which is much smaller than the cases exploded on each pass.
    """
    history = [
        EpochCheckpoint(**file.read_json())
        for file in (folder / "epoch-*.json").matches()
    ]

    def save_checkpoint(checkpoint: EpochCheckpoint) -> None:
        (folder / f"epoch-{checkpoint.epoch:06d}.json").write_json(asdict(checkpoint))
        history.append(checkpoint)

    with cached(training), cached(validation):
        splits = _CaseSplits(
            build_forecast_cases(training), build_forecast_cases(validation)
        )
        if not history:
            save_checkpoint(_init_epoch(splits, predictors))
        while not history[-1].converged and history[-1].epoch < max_epochs:
            save_checkpoint(_run_epoch(splits, predictors, history[-1]))
    return history


def _mean_products(predictors: Sequence[str], factor: str) -> Column:
    means = ", ".join(f"avg({name} * {factor})" for name in ["1", *predictors])
    return expr(f"array({means})")


def _linear_combination_sql(predictors: Sequence[str], weights: Sequence[float]) -> str:
    return " + ".join(
        f"{w!r}D * {name}" for name, w in zip(["1", *predictors], weights)
    )


def _init_epoch(splits: _CaseSplits, predictors: Sequence[str]) -> EpochCheckpoint:
    """Build epoch 0: zero weights and the steepest-descent direction on standardized predictors."""
    train_stats, val_stats = splits.measure(
        rmse=expr("sqrt(avg(target * target))"),
        pull=_mean_products(predictors, "target"),
        moments=array(
            *(struct(*moment_aggregates(col(p).cast("double"))) for p in predictors)
        ),
    )
    weights = [0.0] * (len(predictors) + 1)
    validation_rmse = val_stats and val_stats["rmse"]
    if train_stats is None:
        return EpochCheckpoint(0, weights, None, validation_rmse)
    standardizer = np.diag(
        [1.0, *(m.variance and m.variance**-0.5 for m in train_stats["moments"])]
    )
    standardizer[0, 1:] = -np.diag(standardizer)[1:] * [
        m.mean for m in train_stats["moments"]
    ]
    direction = standardizer @ standardizer.T @ train_stats["pull"]
    next_direction = direction.tolist() if direction.any() else None
    return EpochCheckpoint(
        0,
        weights,
        train_stats["rmse"],
        validation_rmse,
        next_direction,
        standardizer.tolist(),
    )


def _run_epoch(
    splits: _CaseSplits, predictors: Sequence[str], previous: EpochCheckpoint
) -> EpochCheckpoint:
    """Run one conjugate gradient step, using an exact line search on the mean squared error."""
    train_stats, val_stats = splits.measure(
        f"{_linear_combination_sql(predictors, previous.weights)} - target AS error",
        f"{_linear_combination_sql(predictors, previous.direction)} AS slope",
        parabola=expr(
            "array(avg(slope * slope), 2 * avg(error * slope), avg(error * error))"
        ),
        gradient=_mean_products(predictors, "error"),
        curvature=_mean_products(predictors, "slope"),
    )
    quadratic_coef, linear_coef, _ = train_stats["parabola"]
    step_size = -linear_coef / (2 * quadratic_coef) if quadratic_coef else 0.0

    def compute_rmse(stats: Row | None) -> float | None:
        return stats and math.sqrt(max(np.polyval(stats["parabola"], step_size), 0))

    direction = np.array(previous.direction)
    standardizer = np.array(previous.standardizer)
    weights = (previous.weights + step_size * direction).tolist()
    checkpoint = EpochCheckpoint(
        previous.epoch + 1, weights, compute_rmse(train_stats), compute_rmse(val_stats)
    )
    old_grad = standardizer.T @ train_stats["gradient"]
    new_grad = old_grad + step_size * (standardizer.T @ train_stats["curvature"])
    if step_size == 0 or new_grad @ new_grad <= TOLERANCE * max(
        checkpoint.training_rmse**2, 1e-16
    ):
        return checkpoint
    direction = (new_grad @ new_grad) / (
        old_grad @ old_grad
    ) * direction - standardizer @ new_grad
    return replace(
        checkpoint, direction=direction.tolist(), standardizer=previous.standardizer
    )
