"""Detect training documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array

from seqloom.llm.phrase_index import PhraseIndex, build_postings
from seqloom.llm.workspace import workspace
from seqloom.session import materialize

_COVERED_WORDS_SQL = """aggregate(
    sort_array(collect_set(struct(start, end))),
    named_struct('reached', 0L, 'words', 0L),
    (so_far, span) -> named_struct(
        'reached', greatest(so_far.reached, span.end),
        'words', so_far.words + greatest(0L, span.end - greatest(so_far.reached, span.start))),
    so_far -> so_far.words)"""


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    slack: int = 0,
    threshold_divisor: int = 20,
) -> DataFrame:
    """Index the documents, look up every window of the ``benchmark`` items, and flag contamination.

    Each output row has ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (distinct ids of matching items, as sorted strings) and ``contaminated`` (true if
    at least ``n_words / threshold_divisor`` words match). :meth:`PhraseIndex.find` defines the
    matching rules and returns the individual matches.

    A null text has no words and is never contaminated. Long texts are indexed in full. An item with
    a null id counts towards ``n_hit`` but is omitted from ``item_ids``, and duplicate items count
    once. Duplicate documents and those with a null id each produce a row. Other columns are
    ignored. An empty benchmark produces no matches, and empty ``documents`` returns no rows.
    """
    with workspace(documents) as stage:
        index = PhraseIndex(stage(build_postings(documents)))
        hits = index.find(benchmark, stage, window_size, slack).groupBy("doc_number")
        item_ids = sort_array(collect_set(col("item_id").cast("string")))
        hits = hits.agg(
            expr(_COVERED_WORDS_SQL).alias("n_hit"), item_ids.alias("item_ids")
        )
        document_hits = index.documents().join(hits, "doc_number", "left")
        return materialize(
            document_hits.selectExpr(
                "doc_id",
                "n_words",
                "nvl(n_hit, 0) AS n_hit",
                "nvl(item_ids, array()) AS item_ids",
                f"nvl({threshold_divisor:d} * n_hit >= n_words, false) AS contaminated",
            )
        )
