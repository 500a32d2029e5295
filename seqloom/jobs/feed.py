"""Training feed that reads a stored run's datasets as ordered, scaled and padded batches."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, size

from seqloom.config import IDENTITY_NAME, FeedConfig, FeedMode
from seqloom.errors import ConfigError
from seqloom.operators import batching, reading_order
from seqloom.operators.scaling import IDENTITY_TRANSFORM, Transform
from seqloom.schema import FeatureSchema
from seqloom.session import materialize
from seqloom.sources.location import Location
from seqloom.sources.runs import RECORDS, Run, latest_run

EPOCH_KEYS = ["epoch"]

Epochs = int | range | None


class Feed:
    """Reads one run according to a feed configuration.

    Every result has an ``epoch`` column, and batches never span epochs. A repeating mode is read
    for its configured number of epochs, unless ``epochs`` overrides that with a count or a range;
    any other mode is read once. Batches are deterministic for a given seed and epoch.
    """

    def __init__(
        self, config: FeedConfig, run: Run, fitted_run: Run | None = None
    ) -> None:
        self.config = config
        self.run = run
        self.fitted_run = fitted_run or run
        self._transforms = {IDENTITY_NAME: IDENTITY_TRANSFORM}
        self._parsed: dict[str, DataFrame] = {}

    @classmethod
    def of_latest_run(cls, spark: SparkSession, config: FeedConfig) -> Feed:
        """Create a feed for the latest run.

        The run is resolved once, so a run that finishes concurrently cannot cause a mismatch
        between the datasets and the transforms.
        """
        run = latest_run(Location(spark, config.path), config.file_format)
        if config.transform_path in (None, config.path):
            return cls(config, run)
        fitted_run = latest_run(
            Location(spark, config.transform_path), holding="transform"
        )
        return cls(config, run, fitted_run)

    def with_stages(self, mode: str, **overrides: Any) -> Feed:
        """Return a feed for the same run with some of a mode's stage settings overridden."""
        modes = {
            **self.config.modes,
            mode: replace(self.config.stages(mode), **overrides),
        }
        return Feed(replace(self.config, modes=modes), self.run, self.fitted_run)

    def transform(self, mode: str) -> Transform:
        """Return the stored transform used to scale the mode's features."""
        name = self.config.stages(mode).transform
        if name not in self._transforms:
            self._transforms[name] = self.fitted_run.transform(name, self.config.schema)
        return self._transforms[name]

    def schema(self, mode: str) -> FeatureSchema:
        """Return the schema of the mode's records as the model receives them.

        Scaling converts integers to floats, so the stored transform determines their output type.
        """
        declared = self.config.schema
        if any(feature.kind == "int64" for feature in declared):
            return self.transform(mode).output_schema(declared)
        return declared

    def records(self, mode: str) -> DataFrame:
        """Read the mode's records, scaling them if they were stored raw."""
        if self.config.stages(mode).stored_scaled:
            return self.run.examples(mode, self.schema(mode))
        raw = self.run.examples(mode, self.config.schema)
        return self.transform(mode).apply(
            raw, self.config.schema, "file_name", "file_pos"
        )

    def unpadded_batches(self, mode: str, epochs: Epochs = None) -> DataFrame:
        """Return one row per epoch and record, with ``batch``, ``slot`` and the batch shape."""
        return self._batched(mode, epochs)

    def batches(self, mode: str, epochs: Epochs = None) -> DataFrame:
        """Return one row per epoch and record, with ``batch``, ``slot`` and padded lists."""
        return batching.pad_lists(
            self.unpadded_batches(mode, epochs), self.schema(mode)
        )

    def sparse_batches(self, mode: str, epochs: Epochs = None) -> DataFrame:
        """Return one row per epoch and batch, with list features as sparse matrices."""
        return batching.to_sparse_batches(
            self.batches(mode, epochs), self.schema(mode), EPOCH_KEYS
        )

    def model_inputs(self, mode: str, epochs: Epochs = None) -> DataFrame:
        """Build context vectors and step matrices, skipping records with unequal list lengths."""
        lengths = array(*map(batching.length_column, self.config.schema.sequential))
        batched = self._batched(mode, epochs, size(array_distinct(lengths)) <= 1)
        return batching.assemble_inputs(batched, self.schema(mode), EPOCH_KEYS)

    def slots(
        self, mode: str, epochs: Epochs = None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Assign a ``batch``, ``slot`` and batch shape to each record position in each epoch.

        Batching uses only file positions and lengths, so the list columns are shuffled just once.
        """
        stages = self.config.stages(mode)
        schema = self.schema(mode)
        epochs = self._epochs(mode, epochs)
        records = self._columnar(mode)
        position_columns = reading_order.record_position_columns(records)
        lengths = [batching.length_column(feature) for feature in schema.sequential]
        positions = batching.with_lengths(records, schema).select(
            *position_columns, *lengths
        )
        ordered = self._ordered(
            reading_order.repeat(positions, epochs), stages, predicate
        ).drop("turn")
        batched = batching.assign_batches(ordered, stages.batch_size)
        return batching.with_widths(batched, schema, EPOCH_KEYS).drop(*lengths)

    def _batched(
        self, mode: str, epochs: Epochs, predicate: Column | str = "true"
    ) -> DataFrame:
        slots = self.slots(mode, epochs, predicate)
        records = self._columnar(mode)
        # Force a sort-merge join: lists compress so well that Spark, estimating from file size,
        # might otherwise broadcast them.
        return slots.hint("merge").join(
            records, reading_order.record_position_columns(records)[::-1]
        )

    def _columnar(self, mode: str) -> DataFrame:
        """Return the mode's records, materializing record files once as they lack column pruning."""
        if self.run.file_format != RECORDS:
            return self.records(mode)
        if mode not in self._parsed:
            self._parsed[mode] = materialize(self.records(mode))
        return self._parsed[mode]

    def _epochs(self, mode: str, epochs: Epochs) -> range:
        stages = self.config.stages(mode)
        if epochs is None and stages.endless:
            raise ConfigError(
                f"mode {mode!r} repeats without a count; give one, or --epochs"
            )
        if epochs is None:
            epochs = stages.epochs or 1
        if isinstance(epochs, int):
            epochs = range(epochs)
        if not epochs or (
            len(epochs) > 1 and stages.epochs is None and not stages.endless
        ):
            raise ConfigError(f"mode {mode!r} cannot be read for {len(epochs)} epochs")
        return epochs

    def _ordered(
        self, positions: DataFrame, stages: FeedMode, predicate: Column | str
    ) -> DataFrame:
        """Assign the read order of the records that match ``predicate``.

        Filtered-out records still consume a turn in their interleave lane, but are not numbered.
        """
        seed = self.config.seed if stages.shuffle_files else None
        if stages.interleave:
            positions = reading_order.assign_interleave_lanes(
                positions, stages.interleave, EPOCH_KEYS, seed
            )
        positions = positions.where(predicate)
        if stages.shuffle_records:
            # A uniform shuffle discards any prior ordering, so skip computing one.
            return reading_order.order_randomly(positions, self.config.seed, EPOCH_KEYS)
        if stages.interleave:
            return reading_order.order_interleaved(positions, EPOCH_KEYS)
        return reading_order.order_by_file(positions, EPOCH_KEYS, seed)


def create_dataset(
    spark: SparkSession, config: FeedConfig, mode: str, epochs: Epochs = None
) -> DataFrame:
    """Return the padded batches for one mode of the latest finished run."""
    return Feed.of_latest_run(spark, config).batches(mode, epochs)
