"""Data-parallel training of the recurrent forecast model on the feed's padded batches.

Each epoch's batches are assigned round-robin to a fixed number of workers and split into rounds.
In each round, all workers start from the same weights and take one Adam step per batch. Spark then
averages their weights, weighted by sample count. The model therefore depends on the seed and the
worker count, not on the cluster. Only the aggregate, a few hundred values, is collected to the
driver. Failed tasks are retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from seqloom.errors import ConfigError, TrainingError
from seqloom.jobs.feed import Feed
from seqloom.models import recurrent
from seqloom.models.recurrent import PackedSteps
from seqloom.operators.batching import pad_lists
from seqloom.operators.splits import TESTING, TRAINING, VALIDATION
from seqloom.schema import WEATHER_FEATURES
from seqloom.session import checkpoint, create_small_dataframe, staged
from seqloom.sources.location import Location

BATCH_COLUMNS = [
    "batch",
    "duration_length",
    "temperature_length",
    *WEATHER_FEATURES.names,
]


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for splitting an epoch across workers and averaging rounds.

    An epoch has ``rounds`` rounds, or more if needed to limit each worker to ``local_steps``
    batches per round. Without that limit, worker weights would diverge too far to be averaged.
    """

    workers: int = 4
    rounds: int = 2
    local_steps: int = 100
    rate: float = 0.03

    def __post_init__(self) -> None:
        if min(self.workers, self.rounds, self.local_steps) < 1:
            raise ConfigError(
                f"workers, rounds and local steps must be positive, got {self}"
            )

    def round_batches(self, n_batches: int) -> int:
        steps = math.ceil(n_batches / (self.workers * self.rounds))
        return self.workers * max(1, min(steps, self.local_steps))


class Score(NamedTuple):
    """RMSE of the network and the persistence baseline (previous temperature), in scaled units."""

    cases: int
    rmse: float | None
    persistence_rmse: float | None


@dataclass(frozen=True)
class NetworkEpoch:
    """Weights and scores after an epoch. The training score is accumulated during the updates."""

    epoch: int
    weights: list[float]
    training: Score
    validation: Score

    @classmethod
    def load(cls, file: Location) -> NetworkEpoch:
        data = file.read_json()
        scores = Score(*data["training"]), Score(*data["validation"])
        return cls(data["epoch"], data["weights"], *scores)


class TrainedNetwork(NamedTuple):
    """Training history, the best epoch by validation RMSE, and that epoch's test score."""

    history: list[NetworkEpoch]
    best: NetworkEpoch
    testing: Score
    degrees_per_unit: float

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per score, with RMSE converted to degrees."""
        rows = [(epoch.epoch, TRAINING, *epoch.training) for epoch in self.history]
        rows += [(epoch.epoch, VALIDATION, *epoch.validation) for epoch in self.history]
        rows += [(self.best.epoch, TESTING, *self.testing)]
        ddl = (
            "epoch int, mode string, cases bigint, rmse double, persistence_rmse double"
        )
        rmse_cols = {
            name: col(name) * self.degrees_per_unit for name in Score._fields[1:]
        }
        return create_small_dataframe(spark, rows, ddl).withColumns(rmse_cols)


def train_network(
    feed: Feed,
    model_dir: Location,
    epochs: int = 4,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> TrainedNetwork:
    """Train up to ``epochs`` epochs, saving each to ``model_dir`` and resuming from the latest."""
    if epochs < 1:
        raise ConfigError(f"training needs at least one epoch, got {epochs}")
    degrees_per_unit = feed.transform(TRAINING).moments["temperature"].scale.deviation
    history = [
        NetworkEpoch.load(file) for file in (model_dir / "epoch-*.json").matches()
    ]
    weights = (
        history[-1].weights if history else recurrent.initial_weights(feed.config.seed)
    )
    validation_df = checkpoint(_load_padded_batches(feed, VALIDATION))
    n_batches = math.ceil(
        feed.records(TRAINING).count() / feed.config.stages(TRAINING).batch_size
    )
    for epoch in range(len(history), epochs):
        weights, train_score = _train_epoch(feed, epoch, n_batches, weights, schedule)
        history.append(
            NetworkEpoch(epoch, weights, train_score, score(validation_df, weights))
        )
        (model_dir / f"epoch-{epoch:06d}.json").write_json(asdict(history[-1]))
    best_epoch = min(reversed(history), key=lambda epoch: epoch.validation.rmse or 0)
    test_score = score(_load_padded_batches(feed, TESTING), best_epoch.weights)
    return TrainedNetwork(history, best_epoch, test_score, degrees_per_unit)


def score(batches_df: DataFrame, weights: list[float]) -> Score:
    """Evaluate the weights on padded batches. Each batch must be contiguous in one partition."""
    sums_df = batches_df.mapInArrow(
        partial(_score_partition, np.array(weights)), "sums array<double>"
    )
    return _to_score(*_sum_vectors(sums_df, 3))


def _pad_batches(partitioned_df: DataFrame) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions("batch", "slot")
    return pad_lists(sorted_df, WEATHER_FEATURES).select(*BATCH_COLUMNS)


def _load_padded_batches(feed: Feed, mode: str) -> DataFrame:
    return _pad_batches(feed.unpadded_batches(mode, 1).repartition("batch"))


def _train_epoch(
    feed: Feed,
    epoch: int,
    n_batches: int,
    weights: list[float],
    schedule: TrainingSchedule,
) -> tuple[list[float], Score]:
    round_size = schedule.round_batches(n_batches)
    rate = schedule.rate / (1 + epoch / 2)
    batches_df = feed.unpadded_batches(TRAINING, range(epoch, epoch + 1))
    worker_id = expr(f"int(batch % {schedule.workers})")
    totals = np.zeros(3)
    with staged(
        batches_df.withColumn("round", expr(f"batch DIV {round_size}")), "round"
    ) as staged_df:
        for round_id in range(math.ceil(n_batches / round_size)):
            round_df = staged_df.where(col("round") == round_id).repartitionById(
                schedule.workers, worker_id
            )
            sums_df = _pad_batches(round_df).mapInArrow(
                partial(_train_partition, np.array(weights), rate), "sums array<double>"
            )
            error_sums, weighted_sum = np.split(
                np.array(_sum_vectors(sums_df, 3 + len(weights))), [3]
            )
            weights = (
                (weighted_sum / error_sums[0]).tolist() if error_sums[0] else weights
            )
            totals += error_sums
    if not totals[0]:
        raise TrainingError(
            "the training dataset has no usable record of two or more steps"
        )
    return weights, _to_score(*totals)


def _sum_vectors(vectors_df: DataFrame, size: int) -> list[float]:
    """Sum the per-task vectors element-wise with a distributed aggregation."""
    totals = dict(
        vectors_df.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    )
    return [totals.get(index, 0.0) for index in range(size)]


def _to_score(count: float, *squared_error_sums: float) -> Score:
    return Score(
        int(count),
        *(math.sqrt(sse / count) if count else None for sse in squared_error_sums),
    )


def _iter_records(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in chunks:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in chunk.columns)
        )


def _iter_batch_steps(chunks: Iterator[pa.RecordBatch]) -> Iterator[PackedSteps]:
    """Pack each batch, skipping records with mismatched array lengths or non-finite values."""
    for _, records in groupby(_iter_records(chunks), itemgetter(0)):
        _, duration_lengths, lengths, latitude, longitude, duration, temperature = map(
            np.array, zip(*records)
        )
        context = np.column_stack([latitude, longitude])
        is_finite = np.isfinite(np.hstack([context, duration, temperature])).all(axis=1)
        is_valid = is_finite & (duration_lengths == lengths)
        steps = PackedSteps.from_padded(
            context, duration, temperature, lengths * is_valid
        )
        if len(steps.changes):
            yield steps


def _error_sums(errors: np.ndarray, steps: PackedSteps) -> np.ndarray:
    return np.array(
        [len(errors), errors @ errors, np.square(steps.changes, dtype=float).sum()]
    )


def _score_partition(
    weights: np.ndarray, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(3)
    for steps in _iter_batch_steps(chunks):
        sums += _error_sums(recurrent.compute_errors(weights, steps), steps)
    yield pa.record_batch({"sums": [sums]})


def _train_partition(
    weights: np.ndarray, rate: float, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(3)
    optimizer = recurrent.Adam(rate)
    for steps in _iter_batch_steps(chunks):
        errors, gradient = recurrent.compute_errors_and_gradient(weights, steps)
        sums += _error_sums(errors, steps)
        weights = weights - optimizer.step(gradient)
    yield pa.record_batch({"sums": [np.concatenate([sums, sums[0] * weights])]})
