"""Test phrase search against a brute-force scan, and contamination flags against SQL."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_join

from seqloom.llm import queries, queries_sql
from seqloom.llm.decontamination import detect_contamination
from seqloom.llm.phrase_index import PhraseIndex, build_postings
from seqloom.llm.tables import SCHEMAS
from seqloom.llm.workspace import workspace
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_row_counts, documents, prose, run_sql, table


def items(spark, rows):
    return table(spark, rows, SCHEMAS["benchmark"])


def reference_phrase_match(words, phrase, slack):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        prefix = words[: start + len(phrase) + slack]
        end = start
        for word in phrase:
            if word not in prefix[end:]:
                break
            end = prefix.index(word, end) + 1
        else:
            yield start, end


@pytest.mark.parametrize("slack", [0, 2])
def test_phrase_search_matches_brute_force_scan(spark, slack):
    rows = [(i, prose(i, i % 40, 7)) for i in range(120)]
    benchmark_rows = [(i, prose(f"item{i}", 1 + i, 8)) for i in range(9)]
    expected = Counter(
        (doc_id, item_id, item_start, *span)
        for item_id, item in benchmark_rows
        for item_start in range(max(1, len(item.split()) - 3))
        for doc_id, text in rows
        for span in reference_phrase_match(
            text.split(), item.split()[item_start : item_start + 4], slack
        )
    )
    corpus_df = documents(spark, rows)
    with workspace(corpus_df) as stage:
        index = PhraseIndex(stage(build_postings(corpus_df, segment_bytes=500)))
        matches_df = index.find(
            items(spark, benchmark_rows), stage, 4, slack, block_bytes=100
        )
        assert (
            collect_row_counts(
                matches_df, "doc_id", "item_id", "item_start", "start", "end"
            )
            == expected
        )


def test_edge_cases_and_five_percent_contamination_threshold(spark):
    question = " ".join(f"q{i}" for i in range(15))
    benchmark_rows = [
        (10, question),
        (10, question),
        (9, "Q1, q2!"),
        (None, "Élan"),
        (3, None),
        (4, "?"),
    ]
    cases = [
        (1, None, 0, 0, "", False),
        (2, "...", 0, 0, "", False),
        *[(3, question.upper().replace(" ", "_-"), 15, 15, "10,9", True)] * 2,
        (None, "Élan élan", 2, 1, "", True),
        (4, f"{prose(1, 285)} {question}", 300, 15, "10,9", True),
        (5, f"{prose(1, 286)} {question}", 301, 15, "10,9", False),
        (6, f"{prose(2, 60_000)} {question[6:]}", 60_013, 13, "10", False),
        (7, question[9:], 12, 0, "", False),
    ]
    result_df = detect_contamination(
        documents(spark, [case[:2] for case in cases]), items(spark, benchmark_rows)
    )
    result_df = result_df.withColumn("item_ids", array_join("item_ids", ","))
    assert collect_row_counts(result_df) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, data_dir)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
    assert any(expected["contaminated"].to_pylist())


def test_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
    result_df = detect_contamination(
        documents(spark, [(1, "a"), (2, "")]), items(spark, [])
    )
    assert collect_row_counts(result_df, "n_hit", "contaminated") == {(0, False): 2}
