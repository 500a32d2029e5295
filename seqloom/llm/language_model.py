"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. Mixture weights are bucketed by the longest context seen in training and the log2 of
its count. They are fitted by expectation-maximisation on leave-one-out counts: each training text
is held out in turn and predicted from the counts of all the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from seqloom.llm.ngram_counts import (
    BLOCK_BYTES,
    FAN_IN,
    Block,
    encode_blocks,
    exchange_counts,
    decode_responses,
)
from seqloom.llm.tables import select_id_and_text
from seqloom.llm.vectors import run_offsets
from seqloom.llm.workspace import workspace
from seqloom.session import materialize, shuffle_partitions

MAX_ORDER = 4
SHARD_TOKENS = 500_000
EM_ROUNDS, EM_TOLERANCE = 500, 1e-6

# Held-out tokens are binned by their estimates relative to the largest, in log2 steps of 0.5.
# The last level represents zero. This bounds each bucket's histogram regardless of corpus size.
_LEVELS, _STEPS_PER_OCTAVE = 40, 2
_LOG2_COUNT_BUCKETS = 64

_SCORES_DDL = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class ScoringResult:
    """Document scores and mixture weights, indexed as ``weights[orders seen, log2 count]``."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusStats:
    """The model order and the text, token and type counts of the training corpus."""

    order: int
    texts: int
    tokens: int
    types: int


def score_texts(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> ScoringResult:
    """Train on the documents where ``training`` is true, then score all documents.

    Texts are split on whitespace, with A-Z lowercased and an end token appended. Out-of-vocabulary
    words map to a single unknown token. ``scores`` has one row per input row:

    - ``doc_id``, ``held_out`` (not trained on), ``n_tokens`` and ``n_known`` (seen in training);
    - ``train_tokens``, the number of tokens in the training set;
    - ``score``, the text's log10 probability, and ``base_score``, its add-one unigram baseline.

    A null or empty text contains only the end token, and long texts are scored in full. Rows where
    ``training`` is null are held out. Duplicate rows each count, and null ids are preserved. With
    no training data, every token is unknown and every score is 0. Empty input returns no rows.
    Other columns are ignored. ``block_bytes`` and ``fan_in`` limit per-task memory use and do not
    affect results.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    texts = select_id_and_text(
        documents, coalesce(training, lit(False)).alias("training")
    )
    with workspace(texts) as stage:
        blocks = stage(encode_blocks(texts, block_bytes))
        n_tokens, *train_totals = _sum_columns(
            blocks, "n_tokens", "train_texts", "train_tokens"
        )
        n_shards = max(
            2 * shuffle_partitions(texts.sparkSession), n_tokens // SHARD_TOKENS
        )
        responses = [
            exchange_counts(blocks, n, n_shards, stage, fan_in)
            for n in range(1, order + 1)
        ]
        corpus = _CorpusStats(
            order, *train_totals, *_sum_columns(responses[0], "n_types")
        )
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses).groupBy("block")
        )

        def apply_per_block(
            func: Callable[..., pa.Table], schema: str, *args: object
        ) -> DataFrame:
            return cogrouped.applyInArrow(
                lambda row, counts: func(Block.read(row), counts, corpus, *args), schema
            )

        events = apply_per_block(
            _count_held_out_events, "bucket bigint, levels bigint, n bigint"
        )
        weights = _fit_bucket_weights(events, order)
        scores = materialize(apply_per_block(_score_block, _SCORES_DDL, weights))
    return ScoringResult(
        scores, weights.reshape(order + 1, _LOG2_COUNT_BUCKETS, order + 1)
    )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, given one row of estimates per component.

    Each component gets a pseudo-count of one so that no weight falls to zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(EM_ROUNDS):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _estimate_probabilities(
    block: Block, answers: pa.Table, corpus: _CorpusStats, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket, and rows of uniform and maximum-likelihood estimates.

    If ``deleted`` is true, each text's own n-grams are subtracted from the counts (leave-one-out).
    A context's count is the count of the (n-1)-gram ending at the previous token.
    """
    estimates = np.zeros((corpus.order + 1, len(block.tokens)))
    estimates[0] = 1 / (corpus.types + 1)
    buckets = np.zeros(len(block.tokens), np.int64)
    context_counts = block.per_token(corpus.tokens - deleted * block.lengths)
    for order in range(1, corpus.order + 1):
        ngram_ids, counts = decode_responses(block, answers, order)
        if deleted:
            counts -= _counts_within_texts(block, ngram_ids)
        seen = context_counts > 0
        np.divide(counts, context_counts, out=estimates[order], where=seen)
        np.copyto(
            buckets,
            order * _LOG2_COUNT_BUCKETS + np.frexp(context_counts)[1] - 1,
            where=seen,
        )
        context_counts = block.previous(counts, corpus.texts - deleted)
    return buckets, estimates


def _counts_within_texts(block: Block, ngram_ids: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(ngram_ids.astype(np.int64) << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & 0xFFFFFFFF
    text_ids = block.per_token(np.arange(len(block.lengths), dtype=np.int32))
    run_lengths = np.diff(run_offsets(sorted_keys - positions + text_ids[positions]))
    counts = np.empty_like(ngram_ids)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _count_held_out_events(
    block: Block, answers: pa.Table, corpus: _CorpusStats
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(block, answers, corpus, deleted=True)
    train_mask = block.per_token(block.training)
    bins = buckets[train_mask]
    estimates = estimates.astype(np.float32).compress(train_mask, axis=1)
    min_ratio = 2.0 ** ((1 - _LEVELS) / _STEPS_PER_OCTAVE)
    for ratios in estimates / estimates.max(axis=0):
        levels = np.rint(-_STEPS_PER_OCTAVE * np.log2(np.maximum(ratios, min_ratio)))
        bins = bins * _LEVELS + levels.astype(np.int64)
    bins, counts = np.unique(bins, return_counts=True)
    buckets, levels = np.divmod(bins, _LEVELS ** len(estimates))
    return pa.table({"bucket": buckets, "levels": levels, "n": counts})


def _fit_bucket_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit weights per bucket. Empty buckets use the nearest fitted bucket of the same order."""

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("levels"), histogram["bucket"][0].as_py()
        levels = np.array(
            np.unravel_index(histogram["levels"].to_numpy(), [_LEVELS] * (order + 1))
        )
        estimates = np.exp2(-levels / _STEPS_PER_OCTAVE) * (levels < _LEVELS - 1)
        weights = fit_mixture_weights(
            estimates[: bucket // _LOG2_COUNT_BUCKETS + 1], histogram["n"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histograms = (
        events.groupBy("bucket", "levels").agg(F.sum("n").alias("n")).groupBy("bucket")
    )
    fitted = dict(
        histograms.applyInArrow(
            fit_bucket, "bucket bigint, weights array<double>"
        ).collect()
    )
    weights = np.zeros(((order + 1) * _LOG2_COUNT_BUCKETS, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // _LOG2_COUNT_BUCKETS
        neighbours = [
            (abs(other - bucket), other)
            for other in fitted
            if other // _LOG2_COUNT_BUCKETS == bucket_order
        ]
        row[: bucket_order + 1] = (
            fitted[min(neighbours)[1]] if neighbours else 1 / (bucket_order + 1)
        )
    return weights


def _score_block(
    block: Block, answers: pa.Table, corpus: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(block, answers, corpus, deleted=False)
    mixture_probs = sum(
        weight[buckets] * row for weight, row in zip(weights.T, estimates, strict=True)
    )
    counts = np.rint(estimates[1] * corpus.tokens)
    add_one_probs = (counts + 1) / (corpus.tokens + corpus.types + 1)
    scores = {
        "doc_id": block.doc_ids,
        "held_out": ~block.training,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(counts > 0, block.starts),
        "train_tokens": np.full(len(block.lengths), corpus.tokens),
        "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
        "score": np.add.reduceat(np.log10(mixture_probs), block.starts),
    }
    return pa.table(scores)
