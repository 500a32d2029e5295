"""Test weak supervision using simulated votes and held-out accuracy. Toxic text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from seqloom.llm import queries
from seqloom.llm.label_model import LabelModel
from seqloom.llm.lexicon_mining import mine_lexicons
from seqloom.llm.tables import read_table
from seqloom.llm.toxicity import train_toxicity
from seqloom.llm.voters import (
    LEARNED_LEXICONS,
    LEXICONS,
    LABELLING_FUNCTIONS,
    compute_vote_masks,
    count_cues,
    unpack_vote_masks,
    tokenize_words,
)
from tests.llm.corpora import documents, edge_case_rows, prose, table
from tests.tables import get_data_dir, read_rows


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    ("text", "fired"),
    [
        ("", {"no_abuse", "little_abuse"}),
        ("Thanks, a foolproof idiom.", {"courtesy", "no_abuse", "little_abuse"}),
        (
            "You are an IDIOT. Shut up, scum!!!",
            {"insults", "contempt", "abuse", "name_calling"},
        ),
        ("What a shitty f**king day", {"profanity", "masked_swearing"}),
    ],
)
def test_expected_labelling_functions_fire(text, fired):
    texts = pa.array([text])
    cues = count_cues(
        texts, tokenize_words(texts), LEXICONS | dict.fromkeys(LEARNED_LEXICONS, [])
    )
    names = {
        LABELLING_FUNCTIONS[i].name
        for i in np.flatnonzero(unpack_vote_masks(compute_vote_masks(cues))[0])
    }
    assert names == fired | ({"dismissal", "shouting"} if "Shut up" in text else set())


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.3
    polarities = np.array([1, 1, 1, 1, 0, 0, 1])
    vote_rates = np.array(
        [[0.03, 0.1, 0.05, 0.3, 0.7, 0.5, 0], [0.8, 0.7, 0.6, 0.4, 0.1, 0.1, 0]]
    )
    votes = (rng.random((len(y_true), 7)) < vote_rates[y_true.astype(int)]).astype(int)
    votes[:, 6] = votes[:, 3]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((len(counts), 2)), polarities)

    accuracies = [(y_true[votes[:, i] == 1] == polarities[i]).mean() for i in range(7)]
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.06)
    assert model.parents[6] == 3 or model.parents[3] == 6
    assert model.correlations[3, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.93


def test_learns_new_words_from_few_labels_and_scores_edge_cases(spark):
    def make_text(doc_id):
        suffixes = ["", "idiot, moron", f"grolbu{doc_id % 3} grolbu{doc_id % 4}"]
        return f"{prose(doc_id, 40, 300)} {suffixes[doc_id % 10 if doc_id % 10 < 3 else 0]}"

    rows = [*((doc_id, make_text(doc_id)) for doc_id in range(600)), *edge_case_rows()]
    labels = [(doc_id, int(doc_id % 10 in (1, 2))) for doc_id in range(300)]
    documents_df = documents(spark, rows)
    model = train_toxicity(
        documents_df,
        make_labels_df(spark, [*labels, (1, 0), (None, 1), (5, None), (7777, 1)]),
    )
    scores = model.score(documents_df).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.predicted} == {
        doc_id for doc_id in range(600) if doc_id % 10 in (1, 2)
    }


def test_toxicity_scores_are_accurate_on_held_out_labels(spark):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    pairs = [
        (row["toxic"], scores[row["doc_id"]])
        for row in read_rows(get_data_dir("sf0.1"), "labels")
    ]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in pairs if row.held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.88 and y_pred[y_true == 0].mean() < 0.01


def test_lexicon_mining_ignores_spuriously_correlated_words(spark):
    toxic_texts = [
        f"{prose(n, 40, 300)} grolbu{n}a grolbu{n}b {'teapot' * (n < 3)}"
        for n in range(9)
    ]
    rows = [(text, True) for text in toxic_texts] + [
        (prose(n, 40, 300), False) for n in range(200)
    ]
    lexicons = mine_lexicons(table(spark, rows, "text string, toxic boolean"))
    assert lexicons["learned_stems"] == ["grolbu*"] and lexicons["learned_words"] == []


def test_model_trained_on_few_labels_generalizes_to_another_corpus(spark, data_dir):
    train_labels_df = queries.training_labels(spark, data_dir)
    model = train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)
    documents_df, labels_df = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rates_df = (
        model.score(documents_df)
        .join(labels_df, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_label_of_duplicate_rows_is_counted_once(spark):
    rows = [(doc_id, prose(doc_id, 40, 300)) for doc_id in range(50)] + [
        (99, "teapot idiot")
    ] * 500
    labels_df = make_labels_df(spark, [(doc_id, 0) for doc_id in range(50)] + [(99, 1)])
    lexicons = train_toxicity(documents(spark, rows), labels_df).lexicons
    assert [word for name in LEARNED_LEXICONS for word in lexicons[name]] == []


def test_model_trained_on_empty_tables_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "some words")])).first().predicted == 0
