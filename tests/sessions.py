"""Shared test SparkSession and helpers for stress testing, fault injection and job metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from seqloom.session import create_session

MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def start_session() -> SparkSession:
    """Create a session with one task retry and a time zone far from UTC to expose time zone bugs."""
    spark = create_session(
        "tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def measuring(spark: SparkSession) -> Iterator[Counter]:
    """Sum ``shuffled_rows`` and peak sort and join ``memory`` over the jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    assert jobs
    for stage in map(
        status_store.lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            memory=stage.peakExecutionMemory(),
        )
