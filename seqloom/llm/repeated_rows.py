"""Count and salt duplicate rows, which may be too numerous to fit in a single task.

Only rows with the same id can be duplicates, and null ids compare equal here. Ids are counted
first, so text is shuffled only for duplicate ids, and unique ids cost one scan of the id column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from seqloom.llm.workspace import broadcast_if_small, computed

DUPLICATES_PER_CHUNK = 1024


def tallied(texts: DataFrame) -> DataFrame:
    """Deduplicate ``doc_id, text`` rows and add each row's occurrence count as ``copies``."""
    unique_id_rows, duplicate_counts = _split_by_id_uniqueness(texts)
    return unique_id_rows.withColumn("copies", lit(1)).union(duplicate_counts)


def salted(texts: DataFrame) -> DataFrame:
    """Return all ``doc_id, text`` rows with a ``salt`` that distinguishes rows with the same id.

    The salt is null for unique ids. It is independent of partitioning, so it is stable across
    retries. The copies of a row are regenerated in chunks to spread them across tasks.
    """
    unique_id_rows, duplicate_counts = _split_by_id_uniqueness(texts)
    chunks = duplicate_counts.withColumn(
        "first", expr(f"explode(sequence(0, copies - 1, {DUPLICATES_PER_CHUNK}))")
    )
    copy_index = expr(
        f"explode(sequence(first, least(first + {DUPLICATES_PER_CHUNK}, copies) - 1))"
    )
    copies = chunks.repartition("doc_id", "text", "first").withColumn(
        "copy", copy_index
    )
    copies = copies.select("doc_id", "text", xxhash64("text", "copy"))
    return unique_id_rows.withColumn("salt", lit(None)).union(copies)


def _split_by_id_uniqueness(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique id, and counts by ``doc_id, text`` for the remaining rows."""
    id_counts = texts.groupBy(col("doc_id").alias("shared")).count()
    duplicate_ids = computed(id_counts.where("count > 1").select("shared"))
    if duplicate_ids.isEmpty():
        unique_id_rows = texts
        duplicate_id_rows = texts.where(lit(False))
    else:
        duplicate_ids, join_condition = broadcast_if_small(duplicate_ids), expr(
            "doc_id <=> shared"
        )
        unique_id_rows, duplicate_id_rows = (
            texts.join(duplicate_ids, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
    return unique_id_rows, duplicate_id_rows.groupBy("doc_id", "text").agg(
        count("*").alias("copies")
    )
