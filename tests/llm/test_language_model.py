"""Test the deleted interpolation language model against in-memory n-gram counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seqloom.llm.language_model import fit_mixture_weights, score_texts
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows, prose

ROWS = [
    (i, " ".join(prose(i * k % 40, 5, 60) for k in range(1, 9)) + " " + prose(i, 9))
    for i in range(120)
] + edge_case_rows(3000)
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is not None and doc_id % 7]


def ngrams(text):
    """Return the n-grams of order 1 to 3 that end at each token."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def count(texts):
    grams = [
        gram for text in texts for token_grams in ngrams(text) for gram in token_grams
    ]
    return Counter(grams), Counter(gram[:-1] for gram in grams)


COUNTS, CONTEXTS = count(TRAINING_TEXTS)
VOCAB_SIZE = sum(len(gram) == 1 for gram in COUNTS)


def reference_events(text, leave_one_out):
    doc_counts, doc_contexts = count([text] if leave_one_out else [])
    for token_grams in ngrams(text):
        pairs = [
            (COUNTS[g] - doc_counts[g], CONTEXTS[g[:-1]] - doc_contexts[g[:-1]])
            for g in token_grams
        ]
        observed = [(joint, context) for joint, context in pairs if context]
        bucket = len(observed), observed[-1][1].bit_length() - 1
        yield bucket, [
            1 / (VOCAB_SIZE + 1),
            *(joint / context for joint, context in observed),
        ]


@pytest.fixture(scope="module")
def scoring(spark):
    return score_texts(documents(spark, ROWS), col("doc_id") % 7 != 0, block_bytes=3000)


def test_scores_match_reference_implementation(scoring):
    def build_expected_row(doc_id, text):
        counts = np.array([COUNTS[token_grams[0]] for token_grams in ngrams(text)])
        base_score = np.log10((counts + 1) / (CONTEXTS[()] + VOCAB_SIZE + 1)).sum()
        interpolated = [
            scoring.weights[bucket][: len(p)] @ p
            for bucket, p in reference_events(text, False)
        ]
        held_out = doc_id is None or doc_id % 7 == 0
        sizes = len(counts), np.count_nonzero(counts), CONTEXTS[()]
        return doc_id, held_out, *sizes, base_score, np.log10(interpolated).sum()

    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[-1]))

    expected_rows = sort_rows(build_expected_row(*row) for row in ROWS)
    for actual, expected in zip(
        sort_rows(scoring.scores.collect()), expected_rows, strict=True
    ):
        assert actual[:-2] == expected[:-2] and actual[-2:] == pytest.approx(
            expected[-2:], rel=1e-10
        )


def test_weights_match_likelihood_of_unrounded_leave_one_out_fit(scoring):
    buckets = defaultdict(list)
    for bucket, estimates in (
        event for text in TRAINING_TEXTS for event in reference_events(text, True)
    ):
        buckets[bucket].append(estimates)
    log_likelihood = expected_log_likelihood = 0
    for bucket, rows in buckets.items():
        estimates = np.array(rows).T
        log_likelihood += np.log(
            scoring.weights[bucket][: len(estimates)] @ estimates
        ).sum()
        expected_log_likelihood += np.log(
            fit_mixture_weights(estimates, np.ones(len(rows))) @ estimates
        ).sum()
    assert log_likelihood == pytest.approx(expected_log_likelihood, rel=1e-3)
    np.testing.assert_allclose(scoring.weights.sum(axis=2), 1)


def test_scores_are_unchanged_with_low_fan_in(spark, scoring):
    is_training = col("doc_id") % 7 != 0
    result = score_texts(
        documents(spark, ROWS), is_training, block_bytes=1500, fan_in=3
    )
    assert collect_row_counts(result.scores) == collect_row_counts(scoring.scores)


def test_model_beats_unigram_baseline_on_held_out_texts(scoring):
    totals = (
        scoring.scores.where("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert totals[0] > 0.9 * totals[1]


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.5, 0.5, 0.0], [0.0, 0.2, 0.8]])
    counts = 1e6 * (np.array([0.3, 0.7]) @ estimates)
    np.testing.assert_allclose(
        fit_mixture_weights(estimates, counts), [0.3, 0.7], atol=1e-4
    )


def test_scores_are_zero_without_training_data(spark):
    scores_df = score_texts(documents(spark, [(1, "a b")]), lit(False), order=2).scores
    assert [tuple(row) for row in scores_df.collect()] == [
        (1, True, 3, 0, 0, 0, math.log10(1))
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True)).scores.isEmpty()
