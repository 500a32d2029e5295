"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and regex labelling functions vote on every document. A label model estimates their
accuracies and correlations from the aggregated votes, and a logistic regression is trained on its
posterior probabilities. The classifier uses hashed word features as well as the labelling
functions' cues, so it can also rank texts on which all labelling functions agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from seqloom.llm.label_model import LabelModel, logistic
from seqloom.llm.lexicon_mining import mine_lexicons
from seqloom.llm.tables import select_id_and_text
from seqloom.llm.vectors import (
    from_binary_array,
    rebatch_by_size,
    offsets_to_row_indices,
    run_offsets,
    to_binary_array,
)
from seqloom.llm.voters import (
    LEXICONS,
    LABELLING_FUNCTIONS,
    compute_vote_masks,
    count_cues,
    unpack_vote_masks,
    tokenize_words,
)
from seqloom.llm.workspace import workspace

Lexicons = Mapping[str, Sequence[str]]

MAX_LABELLED = 20_000
SAMPLE_TEXTS, SAMPLE_BYTES = 100_000, 16 << 20
WORD_FEATURES = 1 << 16

_CHUNK_BYTES = 2 << 20
_STEPS = 150
_RATE = 0.5
_CUE_PENALTY = 0.1
_WORD_PENALTY = 2.0


@dataclass(frozen=True)
class _Features:
    """Features for a batch of texts: dense cue values and each text's distinct word hashes."""

    cues: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(weights.take(self.words)))[self.offsets]
        return (
            self.cues @ weights[WORD_FEATURES:]
            + np.diff(prefix_sums) * self._word_value()
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        word_grads = np.repeat(errors * self._word_value(), np.diff(self.offsets))
        return np.append(
            np.bincount(self.words, word_grads, WORD_FEATURES), errors @ self.cues
        )

    def _word_value(self) -> np.ndarray:
        return 1 / np.sqrt(np.diff(self.offsets) + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons, a label model over ``voters.LABELLING_FUNCTIONS``, and classifier weights."""

    lexicons: Lexicons
    label_model: LabelModel
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5, else 0).

        The score depends only on the full text, so duplicate rows get equal scores. Null text is
        scored as an empty string. Null ids are passed through, other columns are ignored, and
        empty input produces no rows.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
                margins = _extract_features(batch["text"], self.lexicons)[0].margins(
                    self.weights
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": logistic(margins)}
                )

        scores = select_id_and_text(documents).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on ``documents`` and ``labels`` (``doc_id, toxic``). Labels may be empty.

    A random sample of up to ``max_labelled`` labels is used to mine lexicons and anchor the label
    model, which is fitted on vote counts from all documents. The classifier is fitted on a random
    sample of distinct texts, capped at roughly ``sample_bytes`` bytes and ``SAMPLE_TEXTS`` rows.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to
    toxic. If several rows share an id, its label applies only to the first text in byte order. A
    model trained on no documents predicts everything as non-toxic.
    """
    texts = select_id_and_text(documents)
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts_by_doc = texts.join(broadcast(doc_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    with workspace(texts) as stage:
        labelled = stage(
            texts_by_doc.agg(F.min("text").alias("text")).select("text", "toxic")
        )
        lexicons = LEXICONS | mine_lexicons(labelled)
        stats = _count_vote_masks(
            labelled.union(texts.select("text", lit(None))), lexicons
        )
        counts = stats["unlabelled"]
        label_counts = np.column_stack([stats["clean"], stats["toxic"]])
        polarities = np.array([lf.toxic for lf in LABELLING_FUNCTIONS], int)
        label_model = LabelModel.fit(
            unpack_vote_masks(stats["ballot"]), counts, label_counts, polarities
        )
        downsample_factor = max(
            1, counts.sum() / SAMPLE_TEXTS, stats["bytes"].sum() / sample_bytes
        )
        features, vote_masks = _sample_features(texts, lexicons, 1 / downsample_factor)
    posteriors = label_model.posterior(unpack_vote_masks(vote_masks))
    return ToxicityModel(
        lexicons, label_model, _fit_logistic_regression(features, posteriors)
    )


def _extract_features(
    texts: pa.Array, lexicons: Lexicons
) -> tuple[_Features, np.ndarray]:
    """Return features and vote masks. Each cue yields a count feature and a density feature."""
    words = tokenize_words(texts)
    cues = count_cues(texts, words, lexicons)
    counts = np.column_stack([hits for name, hits in cues.items() if name != "words"])
    density_pct = 100 * counts / np.maximum(cues["words"], 1)[:, None]
    cue_values = np.column_stack(
        [np.tanh(counts / 2), np.tanh(density_pct), np.ones(len(texts))]
    )
    buckets = words.hashes.view(np.int64) & WORD_FEATURES - 1
    row_bucket_keys = np.sort(
        offsets_to_row_indices(words.offsets) * WORD_FEATURES + buckets
    )
    row_bucket_keys = row_bucket_keys[run_offsets(row_bucket_keys)[:-1]]
    offsets = np.searchsorted(
        row_bucket_keys, np.arange(len(texts) + 1) * WORD_FEATURES
    )
    return _Features(
        cue_values, row_bucket_keys & WORD_FEATURES - 1, offsets
    ), compute_vote_masks(cues)


def _count_vote_masks(texts: DataFrame, lexicons: Lexicons) -> dict[str, np.ndarray]:
    """Count texts per vote mask (``ballot``). n labelling functions yield at most 2**n masks."""

    def apply_lfs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            cues = count_cues(batch["text"], tokenize_words(batch["text"]), lexicons)
            yield batch.set_column(0, "ballot", pa.array(compute_vote_masks(cues)))

    with_size = texts.withColumn("size", when(isnull("toxic"), octet_length("text")))
    by_mask = with_size.mapInArrow(
        apply_lfs, "ballot bigint, toxic boolean, size int"
    ).groupBy("ballot")
    stats = by_mask.agg(
        expr("count_if(toxic IS NULL) AS unlabelled"),
        expr("count_if(NOT toxic) AS clean"),
        expr("count_if(toxic) AS toxic"),
        expr("nvl(sum(size), 0) AS bytes"),
    )
    stats = stats.toArrow().sort_by("ballot")
    return {name: stats[name].to_numpy() for name in stats.column_names}


def _sample_features(
    texts: DataFrame, lexicons: Lexicons, fraction: float
) -> tuple[_Features, np.ndarray]:
    """Collect features and vote masks for a sample of distinct texts, plus the empty string."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            features, vote_masks = _extract_features(batch["text"], lexicons)
            cue_offsets = np.arange(len(batch) + 1) * features.cues.shape[1]
            columns = {
                "key": batch["key"],
                "ballot": vote_masks,
                "cues": to_binary_array(features.cues.ravel(), cue_offsets),
                "words": to_binary_array(
                    features.words.astype(np.int32), features.offsets
                ),
            }
            yield pa.record_batch(columns)

    sampled_texts = texts.select("text").where(
        pmod(xxhash64("text"), lit(1 << 48)) < fraction * 2**48
    )
    sampled_texts = sampled_texts.union(
        texts.sparkSession.range(1, numPartitions=1).select(lit(""))
    ).distinct()
    sample = sampled_texts.withColumn("key", xxhash64("text")).mapInArrow(
        featurize, "key bigint, ballot bigint, cues binary, words binary"
    )
    sample = sample.toArrow().sort_by("key")
    words, offsets = from_binary_array(sample["words"], np.int32)
    cues = from_binary_array(sample["cues"], np.float64)[0].reshape(len(sample), -1)
    return _Features(cues, words.astype(np.int64), offsets), sample["ballot"].to_numpy()


def _fit_logistic_regression(features: _Features, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression on soft labels, using AdaGrad with momentum."""
    n_cues = features.cues.shape[1]
    penalty = np.repeat([_WORD_PENALTY, _CUE_PENALTY], [WORD_FEATURES, n_cues])
    weights, velocity, grad_sq_sum = np.zeros((3, len(penalty)))
    for _ in range(_STEPS):
        errors = logistic(features.margins(weights)) - targets
        gradient = features.gradient(errors) + penalty * weights
        grad_sq_sum += gradient**2
        velocity = 0.9 * velocity - _RATE * gradient / (np.sqrt(grad_sq_sum) + penalty)
        weights += velocity
    return weights
