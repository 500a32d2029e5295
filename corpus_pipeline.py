"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The filters preserve all columns; see
:mod:`seqloom.llm.filters` for how each handles null and duplicate ids. Null text is treated as
empty, text is never truncated, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqloom.llm import filters
from seqloom.llm.hash_index import HashIndex
from seqloom.llm.queries import training_labels
from seqloom.llm.reports import packing_report
from seqloom.llm.tables import read_repartitioned, read_table
from seqloom.llm.toxicity import train_toxicity
from seqloom.session import get_work_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier."""
    return filters.drop_toxic(
        docs, train_toxicity(docs, training_labels(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return filters.drop_exact_duplicates(
        docs, HashIndex(get_work_folder(spark, "text-index"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return filters.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return filters.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences."""
    return packing_report(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the final stage's output.

    Each stage writes to ``<output>/<name>``, which the next stage reads. Rerunning with the same
    ``output`` resumes after the last completed stage.
    """
    work_dir = get_work_folder(spark, "corpus", output)
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (work_dir / name).exists():
            with (work_dir / name).publishing() as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
        docs = spark.read.parquet((work_dir / name).path)
    return docs
