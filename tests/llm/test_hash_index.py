"""Test hash index deduplication against plain Python and SQL reference implementations."""

import hashlib
import re
from collections import Counter, defaultdict

from seqloom.llm import queries, queries_sql
from seqloom.llm.hash_index import HashIndex
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    edge_case_rows,
    prose,
    run_sql,
)
from tests.sessions import fail_first_attempt

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\n\v\fb",
    "a\nb",
    " a b",
    "a b ",
    "a\u00a0b",
    "A b",
    "a\x1cb",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS, 500),
    *((i, prose(i % 90 if i % 3 else "hot", 12)) for i in range(300)),
    *edge_case_rows(),
    (None, "a b"),
]


def reference_verdicts(*batches):
    """Return the expected deduplication results for the last of the inserted batches."""
    groups = defaultdict(list)
    for batch_index, rows in enumerate(batches):
        for doc_id, text in rows:
            normalised = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
            groups[normalised].append((batch_index, doc_id is None, doc_id))
    return Counter(
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (batch_index, _, doc_id) in enumerate(sorted(group))
        if batch_index == len(batches) - 1
    )


def assert_valid_directory(index):
    slots = sorted(index.directory().collect())
    depth = max(slot.depth for slot in slots)
    assert [slot.slot for slot in slots] == list(range(2**depth))
    for slot in slots:
        assert slot.bucket == slot.slot >> (depth - slot.depth) << (
            index.key_bits - slot.depth
        )
    return depth


def test_chaining_resolves_hash_collisions_despite_task_failures(spark, folder):
    index = HashIndex(folder, hot_rows=30, key_bits=3)
    assert collect_row_counts(
        index.insert(fail_first_attempt(documents(spark, ROWS)))
    ) == reference_verdicts(ROWS)
    chains = collect_row_counts(index.entries(), "key", "link")
    assert set(chains.values()) == {1} and max(link for _, link in chains) > 5
    assert all(link == 0 or (key, link - 1) in chains for key, link in chains)


def test_incremental_insert_grows_directory_and_preserves_existing_entries(
    spark, folder
):
    index = HashIndex(folder, bucket_bytes=4000, hot_rows=30, key_bits=9)
    first_batch = ROWS[:200]
    second_batch = [(-i, prose(i % 900 if i % 9 else "hot", 12)) for i in range(1200)]
    second_batch += [(2000 + i, prose(i, 400)) for i in range(200)]
    assert collect_row_counts(
        index.insert(documents(spark, first_batch))
    ) == reference_verdicts(first_batch)
    depth = assert_valid_directory(index)
    assert collect_row_counts(
        index.insert(documents(spark, second_batch))
    ) == reference_verdicts(first_batch, second_batch)
    assert assert_valid_directory(index) > depth
    assert set(collect_row_counts(index.entries(), "key", "link").values()) == {1}


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATES, data_dir)
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_empty_input_returns_no_rows_and_creates_one_bucket(spark, folder):
    assert HashIndex(folder).insert(documents(spark, [])).isEmpty()
    assert assert_valid_directory(HashIndex(folder)) == 0
