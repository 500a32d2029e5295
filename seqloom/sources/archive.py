"""Read datasets and transforms of historical runs from the two archive tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from seqloom.errors import RunNotFoundError, SchemaError
from seqloom.operators.scaling import Scale, Transform, scaling_stddev
from seqloom.operators.splits import ANALYSIS
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.sources.location import Location
from seqloom.sources.runs import PARQUET, RunFolder
from seqloom.sources.tables import read_table


@dataclass(frozen=True)
class ArchivedRun:
    """An archived run with the same read interface as a run folder. Empty if ``name`` is None."""

    archive: Archive
    name: str | None
    file_format = PARQUET

    def required(self) -> ArchivedRun:
        """Return this run, or raise ``RunNotFoundError`` if ``name`` is None."""
        if self.name is None:
            raise RunNotFoundError(
                f"the archive in {self.archive.data_dir} holds no run to read"
            )
        return self

    def records(self) -> DataFrame:
        return self.archive.records.where(col("run") == self.name)

    def modes(self) -> list[str]:
        """Return the run's distinct modes (its dataset folder names), sorted."""
        return sorted(
            row["mode"] for row in self.records().select("mode").distinct().collect()
        )

    def examples(self, mode: str, schema: FeatureSchema) -> DataFrame:
        """Return a dataset's schema columns and record positions; empty if it does not exist."""
        records = self.records().where(col("mode") == mode)
        schema.check(records)
        with_positions = records.withColumn("file_pos", col("file_pos").cast("bigint"))
        return schema.project(with_positions, "file_name", "file_pos")

    def transform(self, name: str, schema: FeatureSchema) -> Transform:
        """Load the transform ``name``, raising unless it covers all the archive's features."""
        run_transforms = self.archive.transforms.where(
            col("run") == self.required().name
        )
        stats_df = run_transforms.where(col("name") == name)
        transform = Transform.from_frame(stats_df, WEATHER_FEATURES.names)
        return transform.require(
            WEATHER_FEATURES, f"transform {name!r} of run {self.name}"
        )

    def restore(
        self,
        root: Location,
        modes: Sequence[str],
        schema: FeatureSchema,
        file_format: str = PARQUET,
        transforms: Sequence[str] = (),
        keep_places: bool = True,
    ) -> RunFolder:
        """Restore datasets and transforms to a run folder under ``root``, skipping existing ones.

        With ``keep_places``, records retain their original ``file_name`` and ``file_pos``.
        This requires a shuffle only when writing record files.
        """
        run = RunFolder(root / _validate_folder_name(self.required().name), file_format)
        for name in transforms:
            if not run.transform_folder(name).exists():
                run.write_transform(name, self.transform(name, schema))
        drop_columns = () if keep_places else ("file_name", "file_pos")
        missing = [
            mode
            for mode in modes
            if not run.examples_folder(_validate_folder_name(mode)).exists()
        ]
        datasets = {
            mode: self.examples(mode, schema).drop(*drop_columns) for mode in missing
        }
        run.write_together(datasets, schema)
        if not run.is_finished():
            run.finish({"restored_from": self.archive.data_dir})
        return run


@dataclass(frozen=True)
class Archive:
    """A records table (named by ``table``) and the ``transforms`` table in one data directory."""

    spark: SparkSession
    data_dir: str
    table: str = "records"

    @property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, self.table)

    @property
    def transforms(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "transforms")

    def latest_run(self) -> ArchivedRun:
        """Return the latest run, by name, that has records."""
        return ArchivedRun(self, self.records.agg(F.max("run")).first()[0])

    def latest_fitted_run(self) -> ArchivedRun:
        """Return the latest run, by name, that has a transform."""
        return ArchivedRun(self, self.transforms.agg(F.max("run")).first()[0])

    def scales_by_run(self, schema: FeatureSchema, name: str = ANALYSIS) -> DataFrame:
        """Pivot the scaling statistics to one row for each run that has any transform.

        Join the result to records on ``run`` and access it with :func:`per_run_scale`.
        ``complete`` is true if the run's transform ``name`` covers every scaled feature.
        """
        feature_col = when(col("name") == name, col("feature"))
        stats = {"mean": col("mean"), "deviation": scaling_stddev(col("variance"))}
        columns = [
            F.max(when(feature_col == feature.name, value)).alias(
                f"{feature.name}_{stat}"
            )
            for feature in schema.scaled
            for stat, value in stats.items()
        ]
        feature_count = count_if(
            feature_col.isin([feature.name for feature in schema.scaled])
        )
        complete = (feature_count == len(schema.scaled)).alias("complete")
        return self.transforms.groupBy("run").agg(complete, *columns)


def _validate_folder_name(name: str) -> str:
    """Return an archived run or mode name, rejecting any that could allow path traversal."""
    if name in ("", ".", "..") or "/" in name:
        raise SchemaError(f"{name!r} cannot name a folder")
    return name


def per_run_scale(feature: Feature) -> Scale:
    """Return a feature's per-run scale. Requires a join to :meth:`Archive.scales_by_run`."""
    return Scale(col(f"{feature.name}_mean"), col(f"{feature.name}_deviation"))
