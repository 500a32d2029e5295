"""Test MinHash signatures statistically, and clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from seqloom.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from seqloom.llm.components import connected_components
from seqloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from seqloom.llm.vectors import lengths_to_offsets
from seqloom.llm.workspace import workspace
from seqloom.session import create_small_dataframe
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows, prose


def make_bags(*weights):
    elements = np.array([element for bag in weights for element in bag], np.uint64)
    counts = np.array([count for bag in weights for count in bag.values()])
    return Bags(elements, counts, lengths_to_offsets(list(map(len, weights))))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def shingles(text):
    words = (text or "").lower().split(" ") if text and text.strip() else []
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 700_000_000, 2: 50_000_000}, {1: 600_000_000, 2: 300_000_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = compute_signatures(make_bags(one, other), 8192)
    expected = weighted_jaccard(Counter(one), Counter(other))
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_batch():
    bag = {7: 11, 8: 1}
    other_bags = [dict.fromkeys(range(50_000), 2), {9: 1}]
    assert (
        compute_signatures(make_bags(bag), 130)[0]
        == compute_signatures(make_bags(*other_bags, bag), 130)[2]
    ).all()


def test_shingles_are_weighted_by_frequency():
    bags = build_shingle_bags(pa.array(["a b A b a", "", "É", "é"]), 2)
    assert bags.offsets.tolist() == [0, 2, 3, 4, 5] and bags.weights.tolist() == [
        2,
        2,
        1,
        1,
        1,
    ]
    assert bags.elements[3] == bags.elements[4] != bags.elements[2]


def test_graph_contraction_finds_connected_components(spark):
    rng = random.Random(1)
    path = rng.sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((50, leaf) for leaf in range(40)),
        (70, 71),
    ]
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
    with workspace(edges_df) as stage:
        actual = dict(connected_components(edges_df, stage, task_links=30).collect())
    assert actual == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_clusters_match_all_pairs_comparison(spark):
    base = prose("base", 120)
    passage = prose("passage", 100)
    repeated_phrase = prose("refrain", 8) + " "
    texts = [apply_random_edits(base, 1 + i % 4, i) for i in range(150)]
    texts += [f"{passage} {prose(i, 8 + i % 20)}" for i in range(60)]
    texts += [(repeated_phrase * repeats).strip() for repeats in (3, 10, 11, 30)] + [
        base.upper()
    ] * 30
    texts += [
        prose("edge", 12),
        prose("edge", 14),
        prose("under", 11),
        prose("under", 13),
    ]
    random.Random(2).shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (9100, apply_random_edits(prose("long", 30_000), 300, 0)),
    ]

    doc_shingles = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = combinations(doc_shingles, 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if len(y) < 9 * len(x) and weighted_jaccard(x, y) >= 0.8
    ]
    labels = reference_components(dict(doc_shingles), edges)
    cluster_sizes = Counter(labels[doc_id] for doc_id, _ in doc_shingles)
    expected = Counter(
        (n, labels[n], cluster_sizes[labels[n]], n == labels[n])
        for n, _ in doc_shingles
    )

    result_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(slice_shingles=4000)
    )
    assert collect_row_counts(result_df) == expected
    assert 30 < len(cluster_sizes) < 200


def test_exact_copies_of_near_duplicates_are_not_compared_pairwise(spark):
    text = prose("story", 200)
    rows = [(1, text), (2, f"{text} more")] * 5000 + [(3, prose("other", 200))]
    assert collect_row_counts(cluster_near_duplicates(documents(spark, rows))) == {
        (1, 1, 10_000, True): 5000,
        (2, 1, 10_000, False): 5000,
        (3, 3, 1, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
