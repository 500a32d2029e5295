"""Jobs that write datasets. Each returns its output, read back from the written files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    when,
)

from seqloom.config import BUNDLED_CONFIG_DIR, DEFAULT_SEED, DatasetSpec, Mode
from seqloom.functions.arrays import seconds_between
from seqloom.functions.numeric import is_finite
from seqloom.jobs.feed import Feed
from seqloom.jobs.preprocessing import run_preprocessing
from seqloom.jobs.writer import write_run
from seqloom.operators.ordering import with_file_order_index, random_key
from seqloom.operators.sequences import build_sequences
from seqloom.operators.splits import (
    ANALYSIS,
    DATASET_MODES,
    TESTING,
    TRAINING,
    TRAINING_LABEL,
    VALIDATION,
    in_mode,
)
from seqloom.operators.validation import OK, Validator
from seqloom.plans.defaults import (
    dataset_spec,
    feed_config,
    new_run,
    preprocessing_config,
)
from seqloom.schema import FeatureSchema
from seqloom.session import run_concurrently, staged, store, get_work_folder
from seqloom.sources.quarantine import quarantine
from seqloom.sources.runs import RunFolder
from seqloom.sources.tables import read_table


def preprocessing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run preprocessing end to end, from measurements to a timestamped run folder.

    The run contains the transform fitted on the training years, the scaled training and validation
    datasets, and the raw testing dataset.
    """
    config = preprocessing_config(data_dir, get_work_folder(spark, "runs", output))
    return run_preprocessing(spark, config).datasets(
        DATASET_MODES, config.datasets.schema
    )


def measurements_to_test_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess, then read the raw testing dataset back from the files as scaled batches.

    Arrays are returned unpadded, with their padded length in ``width``.
    """
    runs_root = get_work_folder(spark, "runs", output)
    passthrough_cols = {"id": "string", "year": "int"}
    run_preprocessing(
        spark, preprocessing_config(data_dir, runs_root, **passthrough_cols)
    )
    feed = Feed.of_latest_run(spark, feed_config(runs_root, **passthrough_cols))
    return feed.unpadded_batches(TESTING).selectExpr(
        *passthrough_cols,
        "batch",
        "temperature_width AS width",
        *feed.config.schema.names,
    )


def mode_datasets_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a run from the examples table: route by label, fit, scale, one dataset per mode."""
    spec = dataset_spec(example_id="bigint")
    run = new_run(spark, output)
    write_run(read_table(spark, data_dir, "examples"), spec, run)
    return run.datasets(DATASET_MODES, spec.schema)


def backtest_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[int] = (2018, 2019),
) -> DataFrame:
    """Write one run with a transform, a training and a validation dataset per cutoff year.

    Input examples are relabelled by date. ``training_<cutoff>`` contains the years before the
    cutoff, on which its transform is fitted, and ``validation_<cutoff>`` contains the cutoff year.
    """
    year, labels, modes = F.year("date"), [], []
    for cutoff in cutoffs:
        fit_mode, train_mode, val_mode = (
            f"{name}_{cutoff}" for name in (ANALYSIS, TRAINING, VALIDATION)
        )
        labels.append(
            when(year < cutoff, f"{fit_mode},{train_mode}").when(
                year == cutoff, val_mode
            )
        )
        modes += [
            Mode(fit_mode),
            Mode(train_mode, fit_mode, shuffle=True),
            Mode(val_mode, fit_mode),
        ]
    examples = read_table(spark, data_dir, "examples").withColumn(
        "mode", concat_ws(",", *labels)
    )
    spec = replace(
        dataset_spec(example_id="bigint"), modes=tuple(modes), strict_labels=True
    )
    run = new_run(spark, output)
    write_run(examples, spec, run)
    return run.datasets([mode.name for mode in spec.dataset_modes], spec.schema)


def dataset_totals(
    run: RunFolder, modes: Iterable[str], schema: FeatureSchema
) -> DataFrame:
    """Compute control totals per dataset to detect missing or duplicated examples."""
    sum_squares = (
        "aggregate(temperature, 0D, (total, value) -> total + double(value) * value)"
    )
    totals_dfs = [
        run.examples(mode, schema).agg(
            lit(mode).alias("mode"),
            count("*").alias("examples"),
            count_distinct("example_id").alias("distinct_examples"),
            expr("coalesce(sum(size(temperature)), 0) AS steps"),
            expr(f"coalesce(sum({sum_squares}), 0) AS sum_squares"),
        )
        for mode in modes
    ]
    return reduce(DataFrame.union, totals_dfs)


def example_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid examples cast to the schema's types, and quarantine the rest unchanged.

    The result has a ``verdict`` for every example, and features for those that are 'ok'.
    """
    schema = dataset_spec(example_id="bigint").schema
    validator = Validator(schema, aligned=True, rounded=True)
    examples = read_table(spark, data_dir, "examples")
    folder = get_work_folder(spark, "validation", output)
    write_tasks = [
        partial(
            store, schema.project(validator.accepted(examples)), folder / "accepted"
        ),
        partial(quarantine, validator.rejected(examples), folder / "rejected"),
    ]
    valid_df, _ = run_concurrently(spark, write_tasks)
    verdict_reader = spark.read.schema("example_id bigint, verdict string")
    return valid_df.select(
        "example_id", lit(OK).alias("verdict"), *schema.names
    ).unionByName(
        verdict_reader.parquet((folder / "rejected").path), allowMissingColumns=True
    )


def shuffled_training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly distribute the training examples across balanced shards.

    Each shard is a folder whose files, read in name order, hold its shuffled examples, so the shard
    count does not limit write parallelism. ``shard_pos`` is an example's position when the shard is
    read back.
    """
    training_df = read_table(spark, data_dir, "examples").where(in_mode(TRAINING))
    shuffle_key = random_key(seed, "example_id")
    sort_cols = ["shard", shuffle_key, "example_id"]
    sharded_df = training_df.withColumn("shard", pmod(shuffle_key, shards).cast("int"))
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    stored_df = store(
        sorted_df, get_work_folder(spark, "training-shards", output), "shard"
    )
    return with_file_order_index(stored_df, ["shard"], "shard_pos").select(
        "example_id", "shard", "shard_pos"
    )


def event_sequence_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build datasets of weekly event sequences per user with the same preprocessing steps.

    Durations are in seconds. The latest week is held out for validation; the rest is training data.
    """
    events_df = (
        read_table(spark, data_dir, "events")
        .where(expr("user_id IS NOT NULL AND ts IS NOT NULL") & is_finite("value"))
        .withColumn("week", trunc(to_date("ts"), "week"))
    )
    sequences_df = build_sequences(
        events_df, ["user_id", "week"], "ts", ["value"], seconds_between, to_date("ts")
    )
    spec = DatasetSpec.load(BUNDLED_CONFIG_DIR / "event_weeks.json")
    run = new_run(spark, output)
    with staged(sequences_df) as weekly_df:
        (latest_week,) = weekly_df.agg(F.max("week")).first()
        label = when(col("week") == lit(latest_week), VALIDATION).otherwise(
            TRAINING_LABEL
        )
        write_run(weekly_df.withColumn("mode", label), spec, run)
    datasets_df = run.datasets([TRAINING, VALIDATION], spec.schema)
    return datasets_df.select("user_id", "week", "mode", *spec.schema.names)
