"""Decode and profile serialized examples, and read and write record files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
)

from seqloom.config import BUNDLED_CONFIG_DIR, FeedConfig
from seqloom.functions.arrays import non_missing_indices, non_missing_values
from seqloom.functions.example_codec import decode_example, stored_features
from seqloom.jobs.feed import Feed
from seqloom.jobs.writer import write_run
from seqloom.operators.splits import ANALYSIS, DATASET_MODES
from seqloom.plans.defaults import dataset_spec, feed_config, new_run
from seqloom.schema import WEATHER_FEATURES, Feature, FeatureSchema
from seqloom.session import checkpoint, run_concurrently, store, get_work_folder
from seqloom.sources.archive import Archive
from seqloom.sources.runs import RECORDS, read_record_examples
from seqloom.sources.tables import read_table


def decode_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode serialized examples and quarantine those that are corrupt or violate the schema.

    One pass writes the ``accepted`` and ``quarantine`` partitions; the latter keeps raw payloads.
    """
    decoded = (
        read_table(spark, data_dir, "encoded_records")
        .withColumn("example", decode_example("payload", WEATHER_FEATURES))
        .selectExpr(
            "payload_id",
            "example.*",
            "if(example.status = 'ok', NULL, payload) AS payload",
            "if(example.status = 'ok', 'accepted', 'quarantine') AS outcome",
        )
    )
    stored = store(decoded, get_work_folder(spark, "decoded", output), "outcome")
    return stored.drop("payload", "outcome")


def record_feature_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile feature names, types and lengths in serialized examples to help define a schema.

    Payloads that are not valid messages are skipped. ``absent`` counts messages that do not
    contain the feature under any type.
    """
    messages = read_table(spark, data_dir, "encoded_records").select(
        stored_features("payload")
    )
    # Append a null entry to each message so the same pass also yields the total message count.
    entries = messages.toDF("held").select(inline(expr("array_append(held, NULL)")))
    feature_stats = checkpoint(
        entries.groupBy("feature", "kind").agg(
            count("*").alias("messages"),
            count_if(col("length") == 1).alias("single_valued"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
    )
    total_count = sum(
        row.messages for row in feature_stats.where("feature IS NULL").collect()
    )
    present_count = F.sum("messages").over(Window.partitionBy("feature"))
    return feature_stats.where("feature IS NOT NULL").withColumn(
        "absent", total_count - present_count
    )


def record_file_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training input pipeline from record files to sparse batches for all three datasets.

    The latest ``scattered_records`` run is restored file by file; the feed reads only that folder.
    Returns one row per record and array feature, with non-missing indices in ``steps`` and values
    in ``entries``. :meth:`Feed.sparse_batches` returns the same data as one row per batch.
    """
    root = get_work_folder(spark, "runs", output)
    config = replace(
        FeedConfig.load(BUNDLED_CONFIG_DIR / "record_feed.json"), path=f"{root}/*"
    )
    source_run = Archive(spark, data_dir, "scattered_records").latest_run()
    source_run.restore(
        root, DATASET_MODES, config.schema, RECORDS, transforms=[ANALYSIS]
    )
    feed = Feed.of_latest_run(spark, config)
    sparse_features = [
        struct(
            lit(feature.name).alias("feature"),
            size(feature.name).alias("width"),
            non_missing_indices(col(feature.name), feature.missing).alias("steps"),
            non_missing_values(col(feature.name), feature.missing).alias("entries"),
        )
        for feature in config.schema.sequential
    ]

    def build_sparse_rows(mode: str) -> DataFrame:
        exploded = feed.batches(mode).select(
            "*", lit(mode).alias("mode"), inline(array(*sparse_features))
        )
        return exploded.select(
            *("record_id", "feature", "mode", "file_rank", "batch", "slot"),
            *("latitude", "longitude", "width", "steps", "entries"),
        )

    datasets = run_concurrently(
        spark, [partial(build_sparse_rows, mode) for mode in DATASET_MODES]
    )
    return reduce(DataFrame.union, datasets)


def record_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest archived run as record files, then read back and verify every record."""
    source_run = Archive(spark, data_dir).latest_run()
    schema = WEATHER_FEATURES
    modes = source_run.modes()
    root = get_work_folder(spark, "export", output)
    run = source_run.restore(root, modes, schema, RECORDS, keep_places=False)
    datasets = [
        read_record_examples(run.examples_folder(mode), schema).withColumn(
            "mode", lit(mode)
        )
        for mode in modes
    ]
    return reduce(DataFrame.union, datasets).select(
        "mode", "payload", "checksum", *schema.names
    )


def record_file_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write input examples directly to record files and load all scaled datasets through the feed.

    Record files store only features, so ``example_id`` is encoded as an integer feature.
    """
    schema = FeatureSchema((Feature("example_id", "int64"), *WEATHER_FEATURES))
    run = new_run(spark, output, RECORDS)
    write_run(
        read_table(spark, data_dir, "examples"),
        replace(dataset_spec(), schema=schema),
        run,
    )
    feed = Feed(replace(feed_config(), schema=schema), run)
    datasets = [
        feed.records(mode).select(lit(mode).alias("mode"), *schema.names)
        for mode in DATASET_MODES
    ]
    return reduce(DataFrame.union, datasets)
