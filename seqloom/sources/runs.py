"""Read and write run folders, which store a preprocessing run's transforms and datasets.

    <run>/_started.json               start marker that reserves the folder for one launch
    <run>/_settings.json              the run's schema, modes and file format
    <run>/<analysis mode>/transform/  fitted statistics, as JSON that a trainer can also load
    <run>/<mode>/examples/part-*      one dataset, as Parquet or record files
    <run>/rejected/                   examples that failed schema validation
    <run>/_finished.json              success marker, written last; readers skip runs without it

Each output is written to a hidden staging path and renamed into place, so it appears atomically.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial, reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from seqloom.errors import ConfigError, RunNotFoundError, TransformError
from seqloom.functions.example_codec import decode_example, encode_example
from seqloom.operators.scaling import Transform
from seqloom.schema import FeatureSchema
from seqloom.session import run_concurrently
from seqloom.sources.location import Location
from seqloom.sources.record_files import read_payloads, write_payloads

PARQUET, RECORDS = "parquet", "records"
FILE_FORMATS = (PARQUET, RECORDS)

# Runs are named by start time so that their names sort chronologically.
RUN_NAME_FORMAT = "%Y-%m-%d-%H-%M-%S"


class Run(Protocol):
    """The read interface that the training feed requires from a stored run."""

    file_format: str

    @property
    def name(self) -> str: ...

    def examples(self, mode: str, schema: FeatureSchema) -> DataFrame:
        """Return a dataset's schema columns, plus ``file_name`` and a bigint ``file_pos``."""

    def transform(self, name: str, schema: FeatureSchema) -> Transform:
        """Load the transform fitted on the analysis mode ``name``; raise if it is incomplete."""


class RunFolder:
    """Reads and writes the contents of a single run folder."""

    def __init__(self, location: Location, file_format: str = PARQUET) -> None:
        self.location = location
        self.file_format = file_format

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @property
    def name(self) -> str:
        return self.location.name

    def start(self, job_name: str) -> None:
        """Create the folder with its start marker; raise ``FileExistsError`` if it exists."""
        with self.location.publishing() as staging:
            (staging / "_started.json").write_json({"job_name": job_name})

    def is_started(self) -> bool:
        return (self.location / "_started.json").exists()

    def job_name(self) -> str:
        return (self.location / "_started.json").read_json()["job_name"]

    def pin(self, settings: Mapping[str, Any]) -> None:
        """Save the run's settings, or raise if they differ from those of a previous attempt."""
        file = self.location / "_settings.json"
        requested = {**settings, "format": self.file_format}
        if not file.exists():
            file.write_json(requested)
        elif file.read_json() != json.loads(json.dumps(requested)):
            raise ConfigError(
                f"run {self.name} was begun with other settings; see {file}"
            )

    def finish(self, report: Mapping[str, Any]) -> None:
        """Write the success marker containing ``report``, making the run visible to readers."""
        (self.location / "_finished.json").write_json(report)

    def is_finished(self) -> bool:
        return (self.location / "_finished.json").exists()

    def report(self) -> dict[str, Any]:
        return (self.location / "_finished.json").read_json()

    def transform_folder(self, name: str) -> Location:
        return self.location / name / "transform"

    def examples_folder(self, mode: str) -> Location:
        return self.location / mode / "examples"

    def rejected_folder(self) -> Location:
        return self.location / "rejected"

    def write_transform(self, name: str, transform: Transform) -> None:
        """Atomically write the transform fitted on the analysis mode ``name``."""
        with self.transform_folder(name).publishing() as staging:
            (staging / "statistics.json").write_json(transform.to_records())

    def transform(self, name: str, schema: FeatureSchema) -> Transform:
        """Load the transform ``name``.

        It must cover every feature that is scaled in ``schema`` or was scaled at write time.
        """
        folder = self.transform_folder(name)
        if not folder.exists():
            raise TransformError(f"run {self.name} has no transform {name!r}")
        transform = Transform.from_records((folder / "statistics.json").read_json())
        settings = self.location / "_settings.json"
        saved_features = (
            settings.read_json()["schema"]["features"] if settings.exists() else []
        )
        fitted = {feature["name"] for feature in saved_features if feature["transform"]}
        scaled = [
            feature for feature in schema if feature.transform or feature.name in fitted
        ]
        return transform.require(scaled, f"transform {name!r} of run {self.name}")

    def write_examples(
        self, mode: str, examples: DataFrame, schema: FeatureSchema, subfolder: str = ""
    ) -> None:
        """Atomically write a full dataset, or one ``subfolder`` of an incremental dataset."""
        with (self.examples_folder(mode) / subfolder).publishing() as staging:
            self.write_files(examples, schema, staging)

    def write_together(
        self, datasets: Mapping[str, DataFrame], schema: FeatureSchema
    ) -> None:
        """Write the datasets of several modes concurrently."""
        writes = [
            partial(self.write_examples, *dataset, schema)
            for dataset in datasets.items()
        ]
        run_concurrently(self.spark, writes)

    def write_files(
        self, examples: DataFrame, schema: FeatureSchema, folder: Location
    ) -> None:
        """Write examples to a new folder in this run's format, preserving any record positions."""
        if self.file_format == RECORDS:
            write_payloads(
                examples.withColumn("payload", encode_example(schema)), folder
            )
        else:
            examples.write.parquet(folder.path)

    def examples(self, mode: str, schema: FeatureSchema) -> DataFrame:
        """Read a dataset with the declared schema, plus ``file_name`` and ``file_pos``."""
        folder = self.examples_folder(mode)
        if not folder.exists():
            raise RunNotFoundError(f"run {self.name} has no dataset {mode!r}")
        if self.file_format == RECORDS:
            return read_record_examples(folder, schema).drop("payload", "checksum")
        # Datasets restored from an archive store their original record positions as columns.
        reader = self.spark.read.schema(
            f"{schema.ddl}, file_name string, file_pos bigint"
        )
        df = reader.parquet(
            folder.path, pathGlobFilter="part-*", recursiveFileLookup=True
        )
        return df.selectExpr(
            *(f"`{name}`" for name in schema.types),
            "coalesce(file_name, _metadata.file_name) AS file_name",
            "coalesce(file_pos, _metadata.row_index) AS file_pos",
        )

    def datasets(self, modes: Iterable[str], schema: FeatureSchema) -> DataFrame:
        """Union datasets that share a schema, adding ``mode`` as the first column."""
        dfs = [
            self.examples(mode, schema).select(lit(mode).alias("mode"), *schema.types)
            for mode in modes
        ]
        return reduce(DataFrame.union, dfs)


def read_record_examples(folder: Location, schema: FeatureSchema) -> DataFrame:
    """Read a folder of record files and decode the features, failing on any invalid payload."""
    decoded = read_payloads(folder).withColumn(
        "example", decode_example("payload", schema)
    )
    error_message = format_string(
        "record %d of %s: %s", "file_pos", "file_name", "example.status"
    )
    status_check = when(col("example.status") != "ok", raise_error(error_message))
    examples = decoded.withColumn("example", status_check.otherwise(col("example")))
    features = [f"example.{name}" for name in schema.names]
    return examples.select("payload", "checksum", *features, "file_name", "file_pos")


def start_run(
    template: Location, job_name: str = RUN_NAME_FORMAT, file_format: str = PARQUET
) -> RunFolder:
    """Create a run folder, formatting the path and job name with the same UTC start time.

    If the path exists, retry once after a second, since two launches may share a timestamp. If it
    still exists (e.g. the template has no timestamp), raise ``FileExistsError`` without writing.
    """

    def build_run_folder(now: datetime) -> RunFolder:
        return RunFolder(
            Location(template.spark, now.strftime(template.path)), file_format
        )

    now = datetime.now(UTC)
    if build_run_folder(now).location.exists():
        time.sleep(1)
        now = datetime.now(UTC)
    run = build_run_folder(now)
    run.start(now.strftime(job_name))
    return run


def latest_run(
    pattern: Location, file_format: str = PARQUET, holding: str = "examples"
) -> RunFolder:
    """Return the latest finished run, by name, among the folders that match ``pattern``.

    ``holding`` names the required output, 'examples' or 'transform'. Runs without it are skipped.
    """
    run_paths = {
        output.parent.parent.path for output in (pattern / "*" / holding).matches()
    }
    for path in sorted(run_paths, reverse=True):
        run = RunFolder(Location(pattern.spark, path), file_format)
        if run.is_finished():
            return run
    raise RunNotFoundError(f"no finished run matches {pattern} and holds any {holding}")
