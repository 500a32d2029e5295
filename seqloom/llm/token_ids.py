"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from seqloom.llm.repeated_rows import salted
from seqloom.llm.tables import select_id_and_text
from seqloom.llm.vectors import (
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    to_binary_array,
)
from seqloom.llm.words import WHITE_SPACE, Words

CHUNK_BYTES = 3 << 20
REMEMBERED_WORDS = 1_000_000

_TEXTS_PER_CALL = 256
_PROBE_TEXT = "Tell  me,\tplease:\nit's 12 .5\r\n\v\fcafé \u0301 ΟΔΟΣ ! "
_PIECES_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, salt bigint"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_to_pieces(
    documents: DataFrame, tokenizer_path: Path | str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into full-length pieces plus any remainder.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library, needed only on the driver.
    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, encoded as little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing ``eos_id``, and long text is never truncated.
    Duplicate rows yield duplicate pieces; ``salt`` distinguishes rows with the same id and is null
    otherwise. Null ids are passed through, other columns are ignored, and empty input returns no
    rows.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            n_pieces = -(-token_counts // max_length)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(0, n_pieces) * max_length
            lengths = np.minimum(token_counts[rows] - starts, max_length)
            pieces = {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "ids": to_binary_array(
                    ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ),
                "salt": batch["salt"].take(rows),
            }
            yield pa.record_batch(pieces)

    return salted(select_id_and_text(documents)).mapInArrow(
        tokenize_batches, _PIECES_DDL
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when that does not change the output.

    This holds for tokenizers that discard whitespace, which is detected with a probe text. Other
    tokenizers encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._hashes, self._ids = np.empty(0, np.uint64), self._encode_each([])
        per_word_ids = self._encode_each(_PROBE_TEXT.split())
        full_text_ids = self._encode_each([_PROBE_TEXT])
        self._by_word = per_word_ids.values.equals(full_text_ids.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_each(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = Words(texts, WHITE_SPACE)
        ids = self._look_up(words).take(words.numbers)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _look_up(self, words: Words) -> pa.ListArray:
        """Return the token ids of each distinct word. The cache is kept sorted by word hash."""
        hashes = words.distinct_hashes
        positions = np.searchsorted(self._hashes, hashes)
        is_cache_miss = positions == np.searchsorted(self._hashes, hashes, "right")
        new_ids = self._encode_each(words.vocabulary.filter(is_cache_miss).to_pylist())
        ids = pa.concat_arrays([self._ids, new_ids])
        cached_rows, new_rows = np.split(
            np.arange(len(ids), dtype=np.int32), [len(self._ids)]
        )
        if len(ids) <= REMEMBERED_WORDS:
            self._hashes = np.insert(
                self._hashes, positions[is_cache_miss], hashes[is_cache_miss]
            )
            self._ids = ids.take(
                np.insert(cached_rows, positions[is_cache_miss], new_rows)
            )
        positions[is_cache_miss] = new_rows
        return ids.take(positions)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )
