"""Streaming jobs that process incoming examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seqloom.config import DatasetSpec
from seqloom.jobs.writer import DatasetWriter
from seqloom.operators.scaling import STATISTICS_DDL, compute_moments, merge_moments
from seqloom.operators.splits import ALL_MODES, explode_modes, with_mode_bitmask
from seqloom.operators.validation import Validator
from seqloom.schema import WEATHER_FEATURES, FeatureSchema
from seqloom.session import cached
from seqloom.sources.location import Location
from seqloom.sources.runs import RunFolder
from seqloom.sources.versioned_table import VersionedTable
from seqloom.streaming.deliveries import start, start_summary_query


def statistics_table(output: Location) -> VersionedTable:
    """Return the table that :func:`track_statistics` maintains in ``output``."""
    return VersionedTable(output, f"mode string, {STATISTICS_DDL}")


def track_statistics(
    examples: DataFrame,
    output: Location,
    interval: str | None = None,
    schema: FeatureSchema = WEATHER_FEATURES,
) -> StreamingQuery:
    """Write each mode's feature means and variances after every micro-batch.

    The state holds only running moments per combination of modes, so earlier input is never reread.
    """
    table = statistics_table(output)

    def write_statistics(moments: DataFrame, batch_id: int) -> None:
        table.replace(
            merge_moments(explode_modes(moments, ALL_MODES), ["mode", "feature"]),
            batch_id,
        )

    with_modes = with_mode_bitmask(Validator(schema).accepted(examples), ALL_MODES)
    return start_summary_query(
        compute_moments(with_modes, schema.scaled, ["mode_set"]),
        write_statistics,
        output,
        interval,
    )


def append_datasets(
    examples: DataFrame, spec: DatasetSpec, run: RunFolder, interval: str | None = None
) -> StreamingQuery:
    """Scale incoming examples with the run's stored transforms and append them to its datasets.

    Each micro-batch adds one folder to every dataset and to the quarantine. Folders are written
    atomically and skipped if they exist, so replays are idempotent. The run becomes visible to the
    training feed once the first micro-batch completes.
    """
    spec.check(examples)
    writer = DatasetWriter(spec, run)
    for mode in spec.dataset_modes:
        run.examples_folder(mode.name).make_folder()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            writer.write_datasets(batch_df, f"delivery-{batch_id:010d}")
        if not run.is_finished():
            run.finish({"modes": [mode.name for mode in spec.modes], "growing": True})

    validated_df = writer.with_verdicts(examples)
    return start(
        validated_df.writeStream.foreachBatch(append_batch), run.location, interval
    )
