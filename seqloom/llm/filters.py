"""Filter documents using operator results. Every filter preserves the input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, struct

from seqloom.llm.decontamination import detect_contamination
from seqloom.llm.hash_index import HashIndex, normalise_whitespace
from seqloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from seqloom.llm.tables import null_to_empty
from seqloom.llm.toxicity import ToxicityModel
from seqloom.llm.workspace import broadcast_if_small, computed


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop documents classified as toxic, and all rows that share their id (including null)."""
    return _drop_rejected(documents, model.score(documents).where("predicted = 1"))


def drop_exact_duplicates(documents: DataFrame, index: HashIndex) -> DataFrame:
    """Keep one row per text not already in the index, even if ids are null or duplicated."""
    results = index.insert(documents)
    duplicates = results.where("NOT kept")
    retained = _drop_rejected(documents, duplicates)
    same_id = expr("winner.doc_id <=> loser.doc_id")
    id_conflicts = (
        results.where("kept")
        .alias("winner")
        .join(duplicates.alias("loser"), same_id, "semi")
    )
    id_conflicts = computed(
        id_conflicts.select(struct("doc_id", "text_sha256").alias("key"))
    )
    if id_conflicts.isEmpty():
        return retained
    digest = sha2(normalise_whitespace(null_to_empty("text")), 256).alias("text_sha256")
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), digest)
    keyed = documents.select(join_key.alias("key"), struct("*").alias("row"))
    return retained.union(
        keyed.join(id_conflicts, "key", "semi").dropDuplicates(["key"]).select("row.*")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, and rows with null ids."""
    return _drop_rejected(
        documents, cluster_near_duplicates(documents, config).where("NOT kept")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents, and all rows that share their id (including null)."""
    return _drop_rejected(
        documents, detect_contamination(documents, benchmark).where("contaminated")
    )


def _drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = broadcast_if_small(computed(rejected.select("doc_id").distinct()))
    return documents.join(
        ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
