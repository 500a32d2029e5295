"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqloom.errors import ConfigError
from seqloom.sources.location import Location

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site costs several JVM calls for every column expression that is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum number of partition files open per task, and maximum row group size for each file.
OPEN_FILES, ROW_GROUP_BYTES = 64, 8 * 2**20


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs started within the context."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Wait for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or active_folder
    if folder is None:
        if not sc.master.startswith("local"):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="seqloom-")
    if active_folder is None:
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def get_work_folder(
    spark: SparkSession, prefix: str, path: str | None = None
) -> Location:
    """Return ``path`` if given, otherwise a unique location under the checkpoint folder."""
    if path is not None:
        return Location(spark, path)
    return get_checkpoint_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving their partitioning.

    Columns are re-aliased so the result can be joined to its source without ambiguity.
    """
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint().toDF(*rows.columns)


def write_partitioned(
    rows: DataFrame, folder: Location, column: str, mode: str = "error"
) -> None:
    """Write Parquet partitioned by ``column``, using concurrent writers to avoid a sort.

    By default Spark first sorts each task's rows, which take many times their on-disk size. Here
    a task sorts only after reaching ``OPEN_FILES`` partition values, and only its remaining rows.
    """
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
    with overriding(rows.sparkSession, writer_settings):
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(folder.path, mode, column)


def store(rows: DataFrame, folder: Location, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(folder.path, partitionBy=list(partition_by))
    return (
        folder.spark.read.schema(rows.schema)
        .parquet(folder.path)
        .to(rows.schema.toNullable())
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the checkpoint folder so they survive executor loss."""
    return store(rows, get_work_folder(rows.sparkSession, "table"))


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but yield a temporary table that is deleted on exit."""
    with get_checkpoint_folder(rows.sparkSession).scratch() as folder:
        yield store(rows, folder / "rows", *partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
