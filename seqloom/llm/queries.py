"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length, sha2, size

from seqloom.llm import reports
from seqloom.llm.capture_index import build_capture_index
from seqloom.llm.chat import expand_conversations
from seqloom.llm.decontamination import detect_contamination
from seqloom.llm.hash_index import HashIndex
from seqloom.llm.language_model import score_texts
from seqloom.llm.main_text import extract_main_text
from seqloom.llm.near_duplicates import cluster_near_duplicates
from seqloom.llm.packing import assemble_sequences, estimate_group_count, pack_pieces
from seqloom.llm.repeated_passages import remove_repeats
from seqloom.llm.tables import assign_fold, read_repartitioned, read_table
from seqloom.llm.toxicity import train_toxicity
from seqloom.llm.warc import read_archives, write_archives
from seqloom.session import get_work_folder

LABEL_FOLDS, MODEL_FOLDS = 5, 7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of the seven folds."""
    documents = read_repartitioned(spark, data_dir, "documents")
    scores = score_texts(documents, training=assign_fold(MODEL_FOLDS) != 2).scores
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives at ``output`` and index the captures by URL and date."""
    archive_dir = get_work_folder(spark, "archives", output)
    write_archives(read_repartitioned(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_archives(archive_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "date", "position", "version", "archive", "offset", "length"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return reports.packing_report(read_repartitioned(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequences described by :func:`packed_pieces` as padded token ids."""
    documents = read_repartitioned(spark, data_dir, "documents")
    seq_len = reports.SEQUENCE_LENGTH
    packed = pack_pieces(
        reports.tokenize_with_defaults(documents),
        seq_len,
        estimate_group_count(documents),
    )
    return assemble_sequences(packed, seq_len)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with its context and loss mask."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_repartitioned(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, dropping navigation, ads and markup."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and report removal statistics per document.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, whether or not they
    are removed. ``has_repeats`` flags documents with a byte-level or word-level repeat.
    """
    n_repeated_words = expr(
        "aggregate(word_spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return remove_repeats(
        read_repartitioned(spark, data_dir, "documents"), min_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
        (size("spans") + size("word_spans") > 0).alias("has_repeats"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contamination."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return detect_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert all documents into the hash index at ``output`` and map each to its canonical copy."""
    index = HashIndex(get_work_folder(spark, "text-index", output))
    return index.insert(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of the five label folds."""
    documents = read_repartitioned(spark, data_dir, "documents")
    scores = train_toxicity(documents, training_labels(spark, data_dir)).score(
        documents
    )
    held_out = (assign_fold(LABEL_FOLDS) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training folds. Fold 0 is held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(assign_fold(LABEL_FOLDS) != 0)
