"""Ordering and batching stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, posexplode

from seqloom.config import DEFAULT_SEED
from seqloom.functions.arrays import non_missing_indices, non_missing_values
from seqloom.jobs.feed import Feed, create_dataset
from seqloom.operators import batching, reading_order
from seqloom.operators.ordering import number_sorted
from seqloom.operators.readings import STATION_YEAR_KEY, select_readings
from seqloom.operators.sequences import build_sequences
from seqloom.operators.splits import TESTING, TRAINING, VALIDATION
from seqloom.plans.defaults import feed_config
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.session import shuffle_partitions, get_work_folder
from seqloom.sources.archive import Archive
from seqloom.sources.tables import read_table

DATASET_KEY = ["run", "mode"]
ARCHIVE_SCHEMA = WEATHER_FEATURES.carrying(record_id="bigint")


def archive_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create the default feed from the latest archived run's data and transform."""
    return Feed(
        feed_config(**ARCHIVE_SCHEMA.carried), Archive(spark, data_dir).latest_run()
    )


def training_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the latest run's training dataset as padded batches, reshuffled for each epoch.

    The archived dataset is first restored to a run folder, where the feed finds it by name.
    """
    runs_root = get_work_folder(spark, "runs", output)
    Archive(spark, data_dir).latest_run().restore(runs_root, [TRAINING], ARCHIVE_SCHEMA)
    batches_df = create_dataset(
        spark, feed_config(runs_root, **ARCHIVE_SCHEMA.carried), TRAINING
    )
    return batches_df.select(
        "epoch", "record_id", "batch", "slot", *ARCHIVE_SCHEMA.names
    )


def _interleaved_validation(archive: Archive) -> DataFrame:
    feed = Feed(feed_config(**ARCHIVE_SCHEMA.carried), archive.latest_run().required())
    index_cols = "file_rank", "lane", "batch", "slot"
    return feed.batches(VALIDATION).select(
        "epoch", "record_id", *index_cols, *ARCHIVE_SCHEMA.names
    )


def validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation dataset as padded batches, with files shuffled and interleaved.

    Files are reshuffled for each epoch; record order within each file is preserved.
    """
    return _interleaved_validation(Archive(spark, data_dir)).drop("lane")


def refilled_validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch a validation dataset of hundreds of unevenly sized files, with each record's lane.

    100 interleave lanes are read round-robin, and each opens the next queued file as soon as its
    current file is exhausted.
    """
    return _interleaved_validation(Archive(spark, data_dir, "scattered_records"))


def testing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw testing dataset once, scaled with its run's transform, as padded batches."""
    batches_df = archive_feed(spark, data_dir).batches(TESTING)
    return batches_df.select("record_id", "batch", "slot", *ARCHIVE_SCHEMA.names)


def testing_batches_on_latest_transform(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read the latest raw testing dataset as batches, scaled with the latest transform of any run.

    This is the input for scoring a model that was trained with a newer transform than the data's.
    """
    archive = Archive(spark, data_dir)
    feed = Feed(
        feed_config(**ARCHIVE_SCHEMA.carried),
        archive.latest_run(),
        archive.latest_fitted_run(),
    )
    return feed.batches(TESTING).select(
        "record_id", "batch", "slot", *ARCHIVE_SCHEMA.names
    )


def _flat_sparse_batches(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    batches_df = archive_feed(spark, data_dir).sparse_batches(mode)
    fields = [
        f"{feature.name}.{field} AS {feature.name}_{field}"
        for feature in ARCHIVE_SCHEMA.sequential
        for field in ("slots", "steps", "values", "shape")
    ]
    return batches_df.selectExpr(
        "epoch", "batch", "record_id", "latitude", "longitude", *fields
    )


def sparse_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuffled training epochs as sparse model input, one row per batch."""
    return _flat_sparse_batches(spark, data_dir, TRAINING)


def sparse_testing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the testing dataset as sparse model input, one row per batch."""
    return _flat_sparse_batches(spark, data_dir, TESTING).drop("epoch")


def training_feed_progress(
    spark: SparkSession, data_dir: str, epochs: int = 3
) -> DataFrame:
    """Count the examples in each batch of the repeated training feed, with a running total.

    Only an epoch's last batch can be partial, so the total is derived from the batch index without
    a window over all batches.
    """
    feed = archive_feed(spark, data_dir)
    epoch_size = feed.records(TRAINING).count()
    batch_size = feed.config.stages(TRAINING).batch_size
    counts_df = feed.slots(TRAINING, epochs).groupBy("epoch", "batch").count()
    return counts_df.selectExpr(
        "epoch",
        "batch",
        "int(count) AS examples",
        f"bigint(epoch) * {epoch_size} + batch * {batch_size} + count AS examples_so_far",
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the validation dataset's context vectors, step matrices and sequence lengths.

    Files are read in name order, so each record's slot is deterministic.
    """
    feed = archive_feed(spark, data_dir).with_stages(VALIDATION, shuffle_files=False)
    return feed.model_inputs(VALIDATION, epochs=1).drop("epoch")


def shuffle_records(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the records of every stored dataset reproducibly for each epoch."""
    repeated_df = reading_order.repeat(
        read_table(spark, data_dir, "records"), range(epochs)
    )
    shuffled_df = reading_order.order_randomly(
        repeated_df, seed, [*DATASET_KEY, "epoch"]
    )
    return shuffled_df.select("record_id", "epoch", *DATASET_KEY, "position")


def interleave_files(spark: SparkSession, data_dir: str, lanes: int = 100) -> DataFrame:
    """Interleave each dataset's files, opening the next file as soon as one is exhausted."""
    positions_df = read_table(spark, data_dir, "records").drop(*ARCHIVE_SCHEMA.names)
    interleaved_df = reading_order.order_interleaved(
        reading_order.assign_interleave_lanes(positions_df, lanes, DATASET_KEY),
        DATASET_KEY,
    )
    return interleaved_df.select("record_id", *DATASET_KEY, "lane", "position")


def _latest_in_file_order(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    overrides = {"shuffle_files": False, "interleave": None, "shuffle_records": False}
    return (
        archive_feed(spark, data_dir)
        .with_stages(mode, **overrides)
        .unpadded_batches(mode, 1)
    )


def sparse_batch_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of the validation batches in sparse form: every cell that is not -1.

    Padding zeros are included, while an actual data value of -1 is dropped.
    """
    padded_df = batching.pad_lists(
        _latest_in_file_order(spark, data_dir, VALIDATION), ARCHIVE_SCHEMA
    )
    return batching.sparse_entries(padded_df, ARCHIVE_SCHEMA.sequential)


def sparse_entries_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-padding entries of the training batches, regardless of value."""
    unpadded_df = _latest_in_file_order(spark, data_dir, TRAINING)
    return batching.explode_list_elements(unpadded_df, ARCHIVE_SCHEMA.sequential)


def dense_from_sparse_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the validation batches through sparse form, restoring the padded arrays."""
    padded_df = batching.pad_lists(
        _latest_in_file_order(spark, data_dir, VALIDATION), ARCHIVE_SCHEMA
    )
    dense_df = batching.to_dense_batches(
        batching.to_sparse_batches(padded_df, ARCHIVE_SCHEMA), ARCHIVE_SCHEMA
    )
    exploded_records = posexplode(arrays_zip(*ARCHIVE_SCHEMA.types)).alias(
        "slot", "record"
    )
    return dense_df.select("batch", exploded_records).select(
        "batch", "slot", "record.*"
    )


def text_sequence_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each summer's source flags as a string sequence, padded with '' and made sparse.

    A null flag becomes the missing-value sentinel '-1', so its index is omitted from ``steps``. One
    very long sequence widens every row of its batch, so rows are repartitioned before padding.
    """
    flags = Feature("flags", "string", sequential=True)
    schema = FeatureSchema((flags,))
    readings_df = select_readings(read_table(spark, data_dir, "measurements"))
    flags_df = readings_df.withColumn(flags.name, coalesce("sflag", flags.missing))
    examples = build_sequences(flags_df, STATION_YEAR_KEY, "date", [flags.name]).select(
        *STATION_YEAR_KEY, flags.name
    )
    batched_df = batching.assign_batches(number_sorted(examples, STATION_YEAR_KEY))
    unpadded_df = batching.with_batch_shapes(batched_df, schema)
    repartitioned_df = unpadded_df.repartition(
        shuffle_partitions(spark), *STATION_YEAR_KEY
    )
    return batching.pad_lists(repartitioned_df, schema).select(
        *STATION_YEAR_KEY,
        "batch",
        "slot",
        col(batching.width_column(flags)).alias("width"),
        non_missing_indices(col(flags.name), flags.missing).alias("steps"),
        non_missing_values(col(flags.name), flags.missing).alias("flags"),
    )


def batch_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the padded shape of every batch of every dataset, and how much of it is padding."""
    records_df = read_table(spark, data_dir, "records")
    lengths_df = batching.with_lengths(records_df, ARCHIVE_SCHEMA).drop(
        *ARCHIVE_SCHEMA.names
    )
    ordered_df = reading_order.order_by_file(lengths_df, DATASET_KEY)
    shapes_df = batching.summarize_shapes(
        batching.assign_batches(ordered_df), ARCHIVE_SCHEMA, DATASET_KEY
    )
    total_cells = "bigint(batch_rows) * batch_width"
    return shapes_df.selectExpr(
        "*",
        f"{total_cells} - real_cells AS padding_cells",
        f"try_divide({total_cells} - real_cells, {total_cells}) AS padding_share",
    )
