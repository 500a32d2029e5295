"""Write a run's transforms and datasets from labelled examples."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, substring, when

from seqloom.config import IDENTITY_NAME, DatasetSpec, Mode
from seqloom.operators.ordering import random_key
from seqloom.operators.scaling import IDENTITY_TRANSFORM, Transform, fit
from seqloom.operators.splits import in_mode
from seqloom.operators.validation import OK, Validator
from seqloom.session import cached, run_concurrently, staged
from seqloom.sources.quarantine import quarantine
from seqloom.sources.runs import RunFolder

log = logging.getLogger(__name__)


def write_run(
    examples: DataFrame, spec: DatasetSpec, run: RunFolder, stage: bool = False
) -> None:
    """Fit every analysis mode, write every other mode's dataset, and mark the run finished.

    Examples with a missing or non-finite value are quarantined and counted in the run's report.
    Existing outputs are kept, so rerunning after an interruption writes only what is missing, and
    rerunning a finished run is a no-op.

    ``examples`` are read and validated once, then cached on the executors. This suits a stored
    table, where a lost partition is cheap to reread. With ``stage`` they are instead written to a
    staging table in the shared directory, from which each mode reads only its own partitions.
    """
    if run.is_finished():
        log.info("run %s is finished already", run.name)
        return
    spec.check(examples)
    writer = DatasetWriter(spec, run)
    validated = writer.with_verdicts(examples)
    with (
        staged(validated, "verdict", "_routes") if stage else cached(validated)
    ) as persisted:
        writer.write_transforms(persisted)
        rejected_count = writer.write_datasets(persisted)
    run.finish(
        {"modes": [mode.name for mode in spec.modes], "rejected": rejected_count}
    )


class DatasetWriter:
    """Validates examples and writes any of a run's outputs that do not exist yet."""

    def __init__(self, spec: DatasetSpec, run: RunFolder) -> None:
        run.pin(asdict(spec))
        self.spec = spec
        self.run = run

    def with_verdicts(self, examples: DataFrame) -> DataFrame:
        """Add the validation result (``verdict``) and a membership flag per mode (``_routes``)."""
        mode_filters = (
            in_mode(mode.name, strict=self.spec.strict_labels)
            for mode in self.spec.modes
        )
        routes = concat(
            *(when(predicate, "1").otherwise("0") for predicate in mode_filters)
        )
        verdict = Validator(self.spec.schema).verdict
        return examples.withColumns({"verdict": verdict, "_routes": routes})

    def transform(self, mode: Mode) -> Transform:
        """Load the mode's configured transform from the run."""
        if mode.transform == IDENTITY_NAME:
            return IDENTITY_TRANSFORM
        return self.run.transform(mode.transform, self.spec.schema)

    def write_transforms(self, validated: DataFrame) -> None:
        """Fit and store the transform of each analysis mode."""
        fit_tasks = [
            partial(self._write_transform, validated, mode)
            for mode in self.spec.analysis_modes
            if not self.run.transform_folder(mode.name).exists()
        ]
        run_concurrently(self.run.spark, fit_tasks)

    def write_datasets(self, validated: DataFrame, part: str = "") -> int:
        """Write the datasets and the quarantine, and return the number of rejected examples.

        If ``part`` is set, each output goes to a subdirectory of that name, alongside other parts.
        """
        write_tasks = [
            partial(self._write_dataset, validated, mode, part)
            for mode in self.spec.dataset_modes
            if not (self.run.examples_folder(mode.name) / part).exists()
        ]
        rejected = validated.where(col("verdict") != OK).drop("_routes")
        quarantine_task = partial(
            quarantine, rejected, self.run.rejected_folder() / part
        )
        *_, rejected_count = run_concurrently(
            self.run.spark, [*write_tasks, quarantine_task]
        )
        return rejected_count

    def _members(self, validated: DataFrame, mode: Mode) -> DataFrame:
        mode_filter = substring("_routes", self.spec.modes.index(mode) + 1, 1) == "1"
        return validated.where(mode_filter & (col("verdict") == OK))

    def _write_transform(self, validated: DataFrame, mode: Mode) -> None:
        fitted = fit(
            self._members(validated, mode), self.spec.schema, f"mode {mode.name!r}"
        )
        self.run.write_transform(mode.name, fitted)

    def _write_dataset(self, validated: DataFrame, mode: Mode, part: str) -> None:
        transform = self.transform(mode)
        schema = self.spec.schema
        dataset = transform.apply(self._members(validated, mode), schema)
        if mode.shuffle:
            dataset = shuffle_examples(dataset, self.spec.seed)
        self.run.write_examples(
            mode.name, dataset, transform.output_schema(schema), part
        )


def shuffle_examples(examples: DataFrame, seed: int) -> DataFrame:
    """Randomly shuffle examples across and within partitions of the advisory size.

    Rebalancing also splits partitions that are skewed by many duplicates of one example.
    """
    keyed = examples.withColumn("_key", random_key(seed, *examples.columns))
    return keyed.hint("rebalance", "_key").sortWithinPartitions("_key").drop("_key")
