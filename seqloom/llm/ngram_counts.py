"""Corpus-wide counts of the n-grams ending at each token.

Texts are stored in blocks of a few megabytes. Each block sends its distinct n-grams and local
counts to the shards that own them; each shard sums the counts and responds to every block with the
totals. No n-gram table is collected or broadcast. The most frequent n-gram is a hot key that every
block requests, so requests are merged by tree aggregation through relays, which bounds the fan-in
of each task. N-grams are identified by 63-bit hashes and packed into binary columns for the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from seqloom.llm.vectors import (
    GOLDEN,
    from_binary_array,
    mix64,
    factorize_hashes,
    lengths_to_offsets,
    rebatch_by_size,
    run_offsets,
    to_binary_array,
)
from seqloom.llm.words import WHITE_SPACE, Words
from seqloom.llm.workspace import Stage

BLOCK_BYTES = 4 << 20
FAN_IN = 1 << 14

# Sentinels for start-of-text padding and the end-of-text token in an n-gram.
_START, _END = np.uint64(2), np.uint64(4)
_LARGE_COUNT = 255

_BLOCKS_DDL = (
    "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, "
    "tokens binary, n_tokens bigint, train_tokens bigint, train_texts bigint"
)
_REQUESTS_DDL = "block bigint, shard bigint, keys binary, small binary, large binary"
_RESPONSES_DDL = (
    "block bigint, shard bigint, small binary, large binary, n_types bigint"
)


@dataclass(frozen=True)
class Block:
    """A batch of texts stored as token hashes. Each text has at least its end token."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Block:
        vocabulary = from_binary_array(row["vocabulary"], np.uint64)[0]
        token_ids = (
            from_binary_array(row["tokens"])[0]
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel()
        )
        is_training, lengths = (
            np.asarray(row[name][0].values) for name in ("training", "lengths")
        )
        return cls(
            row["doc_ids"][0].values, is_training, lengths, vocabulary[token_ids]
        )

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def per_token(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, self.lengths)

    def previous(self, token_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag the values by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(token_values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(1, order):
            keys = mix64(self.previous(keys, _START) * GOLDEN + self.tokens)
        return keys >> 1


def encode_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenize ``doc_id, text, training`` rows. Materialize the result to keep block ids stable."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", block_bytes):
            words = Words(pc.ascii_lower(batch["text"]), WHITE_SPACE)
            vocabulary = np.append(words.distinct_hashes, _END)
            token_ids = np.insert(words.numbers, words.offsets[1:], len(vocabulary) - 1)
            lengths = np.diff(words.offsets) + 1
            is_training = np.asarray(batch["training"])
            block = {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "training": [is_training],
                "lengths": [lengths],
                "vocabulary": to_binary_array(vocabulary),
                # Byte stream split: group bytes of equal significance for better compression.
                "tokens": to_binary_array(
                    token_ids.view(np.uint8).reshape(-1, 4).T.ravel()
                ),
                "n_tokens": [len(token_ids)],
                "train_tokens": [lengths[is_training].sum()],
                "train_texts": [is_training.sum()],
            }
            yield pa.record_batch(block)

    return texts.mapInArrow(encode, _BLOCKS_DDL).withColumn(
        "block", monotonically_increasing_id()
    )


def exchange_counts(
    blocks: DataFrame, order: int, n_shards: int, stage: Stage, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the training counts of each materialized block's distinct n-grams of the given order.

    ``n_types`` sums to the number of distinct n-grams in the training texts. Each task aggregates
    requests from at most about ``fan_in`` senders; this setting does not affect the result.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _requests(batch.slice(i, 1), order, n_shards)

    responses = _resolve_requests(
        blocks.mapInArrow(build_requests, _REQUESTS_DDL), blocks.count(), fan_in, stage
    )
    return stage(responses.withColumn("order", lit(order)))


def decode_responses(
    block: Block, responses: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-local id and the corpus-wide count of each token's n-gram."""
    ngram_ids = factorize_hashes(block.ngrams(order))[0]
    counts = _unpack_counts(
        responses.filter(pc.equal(responses["order"], order)).sort_by("shard")
    )
    return ngram_ids, counts[ngram_ids]


def _requests(row: pa.RecordBatch, order: int, n_shards: int) -> pa.RecordBatch:
    """Build a block's count requests, one per shard that owns any of its keys.

    Keys are range-partitioned, so responses sorted by shard line up with the block's sorted keys.
    """
    block = Block.read(row)
    flagged_keys = np.sort(block.ngrams(order) << 1 | block.per_token(block.training))
    run_starts = run_offsets(flagged_keys >> 1)[:-1]
    keys = flagged_keys[run_starts] >> 1
    counts = np.add.reduceat(flagged_keys & 1, run_starts).view(np.int64)
    shard_ids = ((keys >> 31) * n_shards >> 32).view(np.int64)
    offsets = run_offsets(shard_ids)
    requests = {
        "block": pa.repeat(row["block"][0], len(offsets) - 1),
        "shard": shard_ids[offsets[:-1]],
        "keys": to_binary_array(keys, offsets),
    }
    return pa.record_batch(requests | _pack_counts(counts, offsets))


def _resolve_requests(
    requests: DataFrame, n_senders: int, fan_in: int, stage: Stage
) -> DataFrame:
    """Resolve requests per shard. A relay merges its senders' requests and acts as a single block."""
    if n_senders <= fan_in:
        return requests.groupBy("shard").applyInArrow(
            lambda group: _ShardRequests(group).settled(), _RESPONSES_DDL
        )
    n_relays = math.ceil(n_senders / fan_in)
    routed = stage(requests.withColumn("relay", pmod(xxhash64("block"), lit(n_relays))))
    relay_groups = routed.groupBy("shard", "relay")
    merged = relay_groups.applyInArrow(
        lambda group: _ShardRequests(group).merged(), _REQUESTS_DDL
    )
    responses = stage(
        _resolve_requests(merged, n_relays, fan_in, stage).withColumnRenamed(
            "block", "relay"
        )
    )
    return relay_groups.cogroup(responses.groupBy("shard", "relay")).applyInArrow(
        lambda group, response: _ShardRequests(group).passed_on(response),
        _RESPONSES_DDL,
    )


class _ShardRequests:
    """One task's requests for a single shard, with their keys factorized into integer ids."""

    def __init__(self, requests: pa.Table) -> None:
        self._requests = requests
        self._keys, self._offsets = from_binary_array(requests["keys"], np.uint64)
        self._numbers, self._distinct = factorize_hashes(self._keys * GOLDEN)

    def settled(self) -> pa.Table:
        """Return the final responses, assuming these are all of the shard's requests."""
        totals = self._sums()
        return self._answers(totals, np.count_nonzero(totals))

    def merged(self) -> pa.Table:
        """Merge the requests into one, using the relay id as its block id."""
        first_row = self._requests.slice(0, 1)
        keys = self._keys[self._distinct]
        request = {
            "block": first_row["relay"],
            "shard": first_row["shard"],
            "keys": to_binary_array(keys),
        }
        return pa.table(request | _pack_counts(self._sums(), np.array([0, len(keys)])))

    def passed_on(self, response: pa.Table) -> pa.Table:
        """Fan out the merged request's response to the original senders."""
        return self._answers(_unpack_counts(response), response["n_types"][0].as_py())

    def _sums(self) -> np.ndarray:
        return np.bincount(self._numbers, _unpack_counts(self._requests)).astype(
            np.int64
        )

    def _answers(self, totals: np.ndarray, n_types: int) -> pa.Table:
        sender_columns = {name: self._requests[name] for name in ("block", "shard")}
        n_types_column = {"n_types": n_types * (np.arange(len(self._requests)) == 0)}
        return pa.table(
            sender_columns
            | _pack_counts(totals[self._numbers], self._offsets)
            | n_types_column
        )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte, plus an eight-byte overflow value for the few large counts."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small": to_binary_array(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary_array(rows["small"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary_array(rows["large"], np.int64)[0]
    return counts
