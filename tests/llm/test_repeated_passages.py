"""Test suffix sorting against ``sorted``, and passage removal against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from seqloom.llm.queries import repeated_passages
from seqloom.llm.repeated_passages import remove_repeats
from seqloom.llm.suffix_sorting import COVER, PERIOD, SuffixSorter
from seqloom.sources.tables import table_path
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows, prose


def reference_byte_spans(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        is_repeated = np.zeros(len(text), bool)
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            is_repeated[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(text, np.uint8)[~is_repeated].tobytes()
        yield doc_id, len(text), tuple(map(tuple, spans.tolist())), kept_bytes


def collect_byte_spans(spark, rows, *args):
    result = remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept) for r in result
    )


def reference_word_spans(rows, window_size):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        is_repeated = np.zeros(len(text), bool)
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            is_repeated[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, tuple(map(tuple, spans.tolist()))


def collect_word_spans(spark, rows, **kwargs):
    result = remove_repeats(documents(spark, rows), **kwargs).collect()
    return Counter((r.doc_id, tuple(map(tuple, r.word_spans))) for r in result)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"b",
        b"a" * 700,
        b"\0" * 200 + b"\xff\0\0",
        b"abc" * 150 + b"abd" + b"abc" * 170,
        (prose(1, 70) * 3 + prose(2, 50) + prose(1, 69)).encode(),
        bytes(random.Random(1).choices(b"\0\1", [30, 1], k=1280)),
    ],
    ids=range(6),
)
def test_concatenated_buckets_form_suffix_array(text):
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(np.arange(len(text)), 100)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    assert max(map(len, buckets)) <= 100


def test_removed_byte_spans_match_reference(spark):
    passage = prose("passage", 400)
    long_text = prose("long", 30_000)
    texts = [
        *(f"<{passage[:400]}>", f"[{passage[:400]}]"),
        *(f"<{passage[500:899]}>", f"[{passage[500:899]}]"),
        *(passage[1000:1200], passage[1200:1400], passage[1000:1400]),
        *("=" * 400, "-" * 401, "ab" * 200 + "a", "xyz" * 3000, prose(3, 130) * 2),
        *(
            f"é{prose(4, 150)}é",
            f"©{prose(4, 150)}è",
            f"{long_text[-900:]}|{long_text[32_500:33_100]}",
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert collect_byte_spans(spark, rows) == Counter(reference_byte_spans(rows, 400))


def test_report_removes_passages_by_byte_length_not_word_count(spark, tmp_path):
    # Synthetic passages: 399 bytes across many words, and a single 400-byte word.
    many_words = prose("wordy", 200)[:399]
    single_word = prose("joined", 200)[:400].replace(" ", "_")
    assert len(many_words.split()) > 50
    texts = [
        f"<{many_words}>",
        f"[{many_words}]",
        f"é{single_word}>",
        f"[{single_word}]",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    report_df = repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 403, 400, 1, "é>"),
        (3, 402, 400, 1, "[]"),
        (4, 0, 0, 0, ""),
    ]
    assert collect_row_counts(
        report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == Counter(
        (*fields, sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in expected
    )


def test_report_flags_repeats_over_fifty_words_below_byte_threshold(spark, tmp_path):
    # Synthetic passages: 51 short words, 50 short words, and a single 400-byte word.
    over_limit = prose("over", 51)
    at_limit = prose("fifty", 50)
    single_word = prose(0, 200).replace(" ", "_")
    assert len(over_limit) < 400
    texts = [
        f"a {over_limit} b",
        over_limit.replace(" ", "\n"),
        f"c {at_limit} d",
        f"e {at_limit} f",
    ]
    texts += [f"<{single_word[:400]}>", f"[{single_word[:400]}]", None]
    documents(spark, list(enumerate(texts))).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    report_df = repeated_passages(spark, str(tmp_path))
    expected = [
        (0, 0, 51, True),
        (1, 0, 51, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 400, 0, True),
        (5, 400, 0, True),
        (6, 0, 0, False),
    ]
    columns = "doc_id", "n_removed", "n_repeated_words", "has_repeats"
    assert collect_row_counts(report_df, *columns) == Counter(expected)


def test_marked_word_spans_match_reference(spark):
    words = prose("passage", 400).split()
    long_text_words = prose("long", 30_000).split()
    texts = [
        *(words[:60], words[5:56], words[100:150], words[100:150]),
        *(words[200:230], words[230:260], words[200:260], words[300:360] * 2),
        *(
            ["a"] * 51,
            ["b"] * 52,
            ["x", "y", "z"] * 1500,
            [*long_text_words[-90:], "|", *long_text_words[700:760]],
        ),
    ]
    rows = [*enumerate(map(" ".join, texts)), *edge_case_rows()]
    assert collect_word_spans(spark, rows, min_words=51) == Counter(
        reference_word_spans(rows, 51)
    )


def test_skewed_words_exceeding_task_size_are_repartitioned(spark):
    rows = [
        (n, f"{prose(n, 9)} {prose('shared', 6 + n % 5)} {prose(-n, 9)}")
        for n in range(300)
    ]
    actual = collect_word_spans(spark, rows, min_words=8, task_bytes=2000)
    assert actual == Counter(reference_word_spans(rows, 8))


def test_skewed_passage_exceeding_task_size_is_repartitioned(spark):
    rows = [
        (n, f"{prose(n, 9)} {prose('shared', 6 + n % 5)} {prose(-n, 9)}")
        for n in range(300)
    ]
    assert collect_byte_spans(spark, rows, 30, 2000) == Counter(
        reference_byte_spans(rows, 30)
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_byte_spans(spark, [])


def test_empty_input_returns_no_word_spans(spark):
    assert not collect_word_spans(spark, [], min_words=51)
