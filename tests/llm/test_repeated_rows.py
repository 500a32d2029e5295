"""Test duplicate row counting and salting against plain Python counts."""

from collections import Counter

import pytest

from seqloom.llm.repeated_rows import DUPLICATES_PER_CHUNK, salted, tallied
from seqloom.llm.tables import select_id_and_text
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows

ROWS = (
    edge_case_rows(100)
    + [(7, "again")] * (2 * DUPLICATES_PER_CHUNK + 1)
    + [(None, "nameless")] * 3
)
COUNTS = Counter((doc_id, text or "") for doc_id, text in ROWS)


def test_tallied_returns_distinct_rows_with_counts(spark):
    counts_df = tallied(select_id_and_text(documents(spark, ROWS)))
    assert collect_row_counts(counts_df) == {
        (*row, copies): 1 for row, copies in COUNTS.items()
    }


def test_salted_keys_are_unique_and_independent_of_partitioning(spark):
    texts_df = select_id_and_text(documents(spark, ROWS))
    actual = collect_row_counts(salted(texts_df))
    assert Counter(row[:2] for row in actual.elements()) == COUNTS
    assert len({(doc_id, salt) for doc_id, _, salt in actual}) == len(ROWS)
    assert collect_row_counts(salted(texts_df.repartition(5))) == actual


@pytest.mark.parametrize("step", [tallied, salted])
def test_texts_with_unique_ids_are_not_shuffled(spark, capsys, step):
    step(spark.range(9).selectExpr("id AS doc_id", "'same' AS text")).explain()
    assert "Exchange" not in capsys.readouterr().out
