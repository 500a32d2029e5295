"""Group indexed records into batches in padded, sparse or model-input format.

A batch is keyed by ``group_cols``, such as the epoch, and ``batch``. Every window and aggregation
in this module operates on a single batch, so group size is bounded by the batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from seqloom.errors import SchemaError
from seqloom.functions.arrays import (
    pad,
    non_missing_indices,
    non_missing_values,
    to_dense,
    to_rows,
)
from seqloom.schema import Feature, FeatureSchema

BATCH_SIZE = 128


def assign_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Replace ``position`` with ``batch`` and ``slot``. The last batch may be smaller."""
    batch_cols = {
        "batch": expr(f"position DIV {batch_size}"),
        "slot": expr(f"int(position % {batch_size})"),
    }
    return df.withColumns(batch_cols).drop("position")


def width_column(feature: Feature) -> str:
    return f"{feature.name}_width"


def length_column(feature: Feature) -> str:
    return f"{feature.name}_length"


def with_lengths(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add the array length of each sequential feature as ``<name>_length``."""
    return df.withColumns({length_column(f): size(f.name) for f in schema.sequential})


def with_widths(
    lengths_df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``batch_rows`` and ``<name>_width``, each feature's maximum array length in the batch."""
    window = Window.partitionBy(*group_cols, "batch")
    widths = {
        width_column(f): F.max(length_column(f)).over(window) for f in schema.sequential
    }
    return lengths_df.withColumns(
        {"batch_rows": count("*").over(window).cast("int"), **widths}
    )


def with_batch_shapes(
    batched_df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute array lengths, then add the batch shape columns from :func:`with_widths`."""
    return with_widths(with_lengths(batched_df, schema), schema, group_cols)


def pad_lists(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Right-pad the arrays from :func:`with_batch_shapes`, recording their original lengths."""
    padded_cols = {
        f.name: pad(col(f.name), col(width_column(f)), f.padding)
        for f in schema.sequential
    }
    return with_lengths(df, schema).withColumns(padded_cols)


def pad_batches(
    batched_df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pad each array to its batch width. Padding runs after the shuffle to reduce shuffle size."""
    return pad_lists(with_batch_shapes(batched_df, schema, group_cols), schema)


def summarize_shapes(
    lengths_df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``batch_rows``, ``batch_width`` and ``real_cells`` per batch and sequential feature.

    Requires only the batch key and the columns added by :func:`with_lengths`.
    """
    feature_lengths = [
        struct(lit(f.name).alias("feature"), col(length_column(f)).alias("length"))
        for f in schema.sequential
    ]
    return (
        lengths_df.select(*group_cols, "batch", inline(array(*feature_lengths)))
        .groupBy(*group_cols, "batch", "feature")
        .agg(
            count("*").cast("int").alias("batch_rows"),
            F.max("length").alias("batch_width"),
            F.sum("length").alias("real_cells"),
        )
    )


def explode_list_elements(
    df: DataFrame, features: Sequence[Feature], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per array element, with its indices and batch shape.

    For the unpadded output of :func:`with_batch_shapes`, this is one row per actual time step.
    """
    if len({feature.kind for feature in features}) != 1:
        raise SchemaError(
            "cells share one value column, so their features must be of one kind"
        )
    feature_structs = [
        struct(
            lit(f.name).alias("feature"),
            col(f.name).alias("values"),
            col(width_column(f)).alias("batch_width"),
        )
        for f in features
    ]
    unpivoted_df = df.select(
        *group_cols, "batch", "slot", "batch_rows", inline(array(*feature_structs))
    )
    element = posexplode("values").alias("step", "value")
    return unpivoted_df.select(
        *group_cols, "batch", "feature", "slot", element, "batch_rows", "batch_width"
    )


def sparse_entries(
    padded_df: DataFrame, features: Sequence[Feature], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the elements of padded batches that differ from the missing-value sentinel.

    Padding differs from the sentinel and is kept. Actual values equal to the sentinel are dropped.
    """
    return explode_list_elements(padded_df, features, group_cols).where(
        col("value") != features[0].missing
    )


def _collect_by_batch(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct("slot", *columns)))
    return df.groupBy(*group_cols, "batch").agg(sorted_rows.alias("slots"))


def to_sparse_batches(
    padded_df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch in the sparse format used for training.

    Scalars become arrays in slot order. Each sequential feature becomes a coordinate-format (COO)
    struct of ``slots``, ``steps``, ``values`` and the ``shape`` of the padded matrix. Entries are
    in row-major order and exclude values equal to the missing-value sentinel.
    """

    def to_sparse_row(feature: Feature) -> Column:
        values = non_missing_values(col(feature.name), feature.missing)
        return struct(
            array_repeat("slot", size(values)).alias("slots"),
            non_missing_indices(col(feature.name), feature.missing).alias("steps"),
            values.alias("values"),
            size(feature.name).alias("width"),
        )

    def to_sparse_matrix(feature: Feature) -> Column:
        rows = col(f"slots.{feature.name}")
        fields = [
            flatten(rows[field]).alias(field) for field in ("slots", "steps", "values")
        ]
        return struct(*fields, array(size(rows), rows[0]["width"]).alias("shape"))

    sparse_df = padded_df.withColumns(
        {feature.name: to_sparse_row(feature) for feature in schema.sequential}
    )
    columns = {name: col(f"slots.{name}") for name in schema.types}
    columns.update(
        {feature.name: to_sparse_matrix(feature) for feature in schema.sequential}
    )
    return _collect_by_batch(sparse_df, list(columns), group_cols).select(
        *group_cols, "batch", *(column.alias(name) for name, column in columns.items())
    )


def to_dense_batches(sparse_df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Densify :func:`to_sparse_batches` output, filling absent entries with the sentinel."""

    def to_dense_matrix(feature: Feature) -> Column:
        matrix = col(feature.name)
        n_rows = matrix["shape"][0]
        width = matrix["shape"][1]
        indices = zip_with(
            matrix["slots"], matrix["steps"], lambda slot, step: slot * width + step
        )
        return to_rows(
            to_dense(indices, matrix["values"], n_rows * width, feature.missing), n_rows
        )

    return sparse_df.withColumns(
        {feature.name: to_dense_matrix(feature) for feature in schema.sequential}
    )


def assemble_inputs(
    df: DataFrame, schema: FeatureSchema, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build per-record model inputs from :func:`with_batch_shapes` output with aligned arrays.

    ``context`` holds the scalar features. ``sequence`` holds one vector of sequential features per
    time step, zero-padded to the longest record in the batch. ``sequence_length`` is the unpadded
    length. Vector elements are ordered by feature name, regardless of schema order.
    """
    if string_cols := [feature.name for feature in schema if feature.kind == "string"]:
        raise SchemaError(
            f"model inputs are numeric, but {', '.join(string_cols)} holds text"
        )
    if not schema.sequential:
        raise SchemaError("model inputs need at least one sequential feature")
    scalar_cols = sorted(feature.name for feature in schema.contextual)
    array_cols = sorted(feature.name for feature in schema.sequential)
    length = size(array_cols[0])
    steps = transform(
        arrays_zip(*array_cols),
        lambda step: array(*(step[name].cast("float") for name in array_cols)),
    )
    zeros = array_repeat(lit(0).cast("float"), len(array_cols))
    return df.select(
        *group_cols,
        *schema.carried,
        "batch",
        "slot",
        array(*scalar_cols).cast("array<float>").alias("context"),
        pad(steps, col(width_column(schema.sequential[0])), zeros).alias("sequence"),
        length.alias("sequence_length"),
    )
