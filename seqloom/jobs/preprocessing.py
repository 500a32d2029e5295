"""The preprocessing job: run the configured selection query and write a run from its examples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seqloom.config import PreprocessingConfig
from seqloom.errors import RunNotFoundError
from seqloom.functions.fingerprint import register_fingerprint
from seqloom.jobs.writer import write_run
from seqloom.session import job_description
from seqloom.sources.location import Location
from seqloom.sources.runs import RunFolder, start_run

log = logging.getLogger(__name__)


def select_examples(spark: SparkSession, config: PreprocessingConfig) -> DataFrame:
    """Return the result of the selection query, which may call ``farm_fingerprint``."""
    register_fingerprint(spark)
    tables = {name: spark.read.parquet(path) for name, path in config.tables.items()}
    return spark.sql(config.query, dict(config.parameters), **tables)


def run_preprocessing(
    spark: SparkSession, config: PreprocessingConfig, resume_path: str | None = None
) -> RunFolder:
    """Write a new timestamped run, or resume the interrupted run at ``resume_path``.

    The query is validated against the schema before a run directory is reserved. It is then
    executed once, regardless of the number of modes.
    """
    examples = select_examples(spark, config)
    config.datasets.check(examples)
    if resume_path is None:
        run = start_run(
            Location(spark, config.output), config.job_name, config.file_format
        )
    else:
        run = RunFolder(Location(spark, resume_path), config.file_format)
        if not run.is_started():
            raise RunNotFoundError(f"there is no run to resume in {resume_path}")
    with job_description(spark, run.job_name()):
        write_run(examples, config.datasets, run, stage=True)
    log.info("run %s is in %s", run.name, run.location)
    return run
