"""Streaming jobs configured with a data folder's static tables and an output folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seqloom.jobs.example_table import ExampleTable
from seqloom.operators.readings import build_station_lookup
from seqloom.operators.splits import ANALYSIS, DATASET_MODES
from seqloom.plans.defaults import dataset_spec
from seqloom.sources.archive import Archive
from seqloom.sources.location import Location
from seqloom.sources.runs import RunFolder
from seqloom.sources.tables import read_table
from seqloom.streaming import examples, measurements, revisions
from seqloom.streaming.deliveries import read_file_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over incoming files for ``table``; ``result`` reads its current output."""

    table: str
    start: Callable[..., StreamingQuery]
    result: Callable[[], DataFrame]

    def follow(
        self, inbox: Location, interval: str | None = None, max_bytes: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job on the files in ``inbox``."""
        return self.start(
            read_file_stream(inbox, self.table, max_bytes), interval=interval
        )


def summer_readings(data_dir: str, output: Location) -> StreamJob:
    """Build a job that appends valid summer maxima, with station coordinates, to a table."""
    stations = read_table(output.spark, data_dir, "stations")
    start = partial(measurements.append_readings, stations=stations, output=output)
    return StreamJob(
        "measurements", start, partial(measurements.stored_readings, output)
    )


def current_examples(data_dir: str, output: Location) -> StreamJob:
    """Build a job that upserts labelled station-year examples, handling out-of-order readings."""
    stations = read_table(output.spark, data_dir, "stations")
    table = ExampleTable(output)
    start = partial(measurements.upsert_examples, examples=table)
    return StreamJob(
        "measurements", start, lambda: table.read(build_station_lookup(stations))
    )


def load_monitor(data_dir: str, output: Location) -> StreamJob:
    """Build a job that counts rows, quality failures, readings and late readings per load day."""
    start = partial(measurements.monitor_loads, output=output)
    return StreamJob("measurements", start, measurements.daily_loads_table(output).read)


def mode_statistics(data_dir: str, output: Location) -> StreamJob:
    """Build a job that updates each mode's feature means and variances as examples arrive."""
    start = partial(examples.track_statistics, output=output)
    return StreamJob("examples", start, examples.statistics_table(output).read)


def mode_datasets(data_dir: str, output: Location) -> StreamJob:
    """Build a job that scales examples and appends them to per-mode datasets or a quarantine.

    The first start copies the latest archived transform to ``output``. Restarts reuse that
    copy, so a transform fitted later cannot cause inconsistent scaling within a dataset.
    """
    spec = dataset_spec(example_id="bigint")
    run = RunFolder(output)
    if not run.transform_folder(ANALYSIS).exists():
        fitted_run = Archive(output.spark, data_dir).latest_fitted_run()
        run.write_transform(ANALYSIS, fitted_run.transform(ANALYSIS, spec.schema))
    start = partial(examples.append_datasets, spec=spec, run=run)
    return StreamJob(
        "examples", start, partial(run.datasets, DATASET_MODES, spec.schema)
    )


def latest_revisions(data_dir: str, output: Location) -> StreamJob:
    """Build a job that upserts the latest revision of each measurement from the change feed."""
    table = revisions.latest_revisions_table(output)
    return StreamJob(
        "revisions", partial(revisions.upsert_winners, winners=table), table.read
    )
