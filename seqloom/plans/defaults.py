"""Bundled default configurations, with overrides for the data and output directories."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from seqloom.config import (
    BUNDLED_CONFIG_DIR,
    DatasetSpec,
    FeedConfig,
    PreprocessingConfig,
)
from seqloom.session import get_work_folder
from seqloom.sources.location import Location
from seqloom.sources.runs import PARQUET, RUN_NAME_FORMAT, RunFolder, start_run
from seqloom.sources.tables import table_path


def run_template(root: Location) -> str:
    """Return the ``strftime`` path template for run folders under ``root``."""
    return f"{root.path.replace('%', '%%')}/{RUN_NAME_FORMAT}"


def new_run(
    spark: SparkSession, output: str | None, file_format: str = PARQUET
) -> RunFolder:
    """Start a timestamped run under ``output``."""
    template = run_template(get_work_folder(spark, "runs", output))
    return start_run(Location(spark, template), file_format=file_format)


def dataset_spec(**carried: str) -> DatasetSpec:
    """Load the default spec (weather features, four modes) with the given passthrough columns."""
    spec = DatasetSpec.load(BUNDLED_CONFIG_DIR / "preprocessing.json")
    return replace(spec, schema=spec.schema.carrying(**carried))


def preprocessing_config(
    data_dir: str, root: Location, **carried: str
) -> PreprocessingConfig:
    """Configure the summer examples job to read from ``data_dir`` and write under ``root``."""
    config = PreprocessingConfig.load(BUNDLED_CONFIG_DIR / "preprocessing.json")
    return replace(
        config,
        datasets=dataset_spec(**carried),
        tables={name: table_path(data_dir, name) for name in config.tables},
        output=run_template(root),
    )


def feed_config(root: Location | None = None, **carried: str) -> FeedConfig:
    """Load the default feed config, using ``root`` as the run search path if provided."""
    config = FeedConfig.load(BUNDLED_CONFIG_DIR / "feed.json")
    path = config.path if root is None else f"{root}/*"
    return replace(config, path=path, schema=config.schema.carrying(**carried))
