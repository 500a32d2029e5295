"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document: each *segment* covers a few megabytes of text, so it is built
without a shuffle and posting lists stay short, even for the most frequent term. Each row holds one
term's delta-encoded positions in one segment. The empty term's row lists the segment's documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from seqloom.llm.tables import null_to_empty, select_id_and_text
from seqloom.llm.vectors import (
    from_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    iter_row_slices,
    to_binary_array,
)
from seqloom.llm.words import NON_ALPHANUMERIC, Words
from seqloom.llm.workspace import Stage

SEGMENT_BYTES = 3 << 20
QUERY_BLOCK_BYTES = 2 << 20

_CANDIDATES_PER_CHUNK = 1 << 19
_POSITION_MASK = 0xFFFFFFFF
_POSTINGS_DDL = "term string, gaps binary, doc_ids array<bigint>, lengths array<bigint>, segment bigint"


def build_postings(
    documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the index rows, to be materialized and then wrapped in a :class:`PhraseIndex`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", segment_bytes):
            words = Words(pc.ascii_lower(batch["text"]), NON_ALPHANUMERIC)
            keys = np.sort(
                words.numbers.astype(np.int64) << 32 | np.arange(len(words.numbers))
            )
            offsets = lengths_to_offsets(np.bincount(words.numbers))
            gaps = np.diff(keys, prepend=0)
            gaps[offsets[:-1]] = keys[offsets[:-1]] & _POSITION_MASK
            terms = pa.concat_arrays([pa.array([""]), words.vocabulary])
            doc_list_offsets = np.minimum(np.arange(len(terms) + 1), 1) * len(batch)
            columns = {
                "term": terms,
                "gaps": to_binary_array(gaps.astype(np.uint32), np.append(0, offsets)),
                "doc_ids": pa.ListArray.from_arrays(doc_list_offsets, batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays(
                    doc_list_offsets, np.diff(words.offsets)
                ),
                "segment": pa.repeat(batch["serial"][0], len(terms)),
            }
            yield pa.record_batch(columns)

    row_id = monotonically_increasing_id().alias("serial")
    return select_id_and_text(documents, row_id).mapInArrow(
        build_segments, _POSTINGS_DDL
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A phrase search index over materialized postings.

    ``doc_number`` uniquely identifies an indexed row, even if its ``doc_id`` is null or duplicated.
    """

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return ``doc_number``, ``doc_id`` and ``n_words`` for every indexed row."""
        rows = self.postings.where("term = ''").select(
            "segment", posexplode(arrays_zip("doc_ids", "lengths"))
        )
        return rows.selectExpr(
            "segment + pos AS doc_number",
            "col.doc_ids AS doc_id",
            "col.lengths AS n_words",
        )

    def find(
        self,
        items: DataFrame,
        stage: Stage,
        window_size: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of each ``window_size``-word sliding window of ``item_id, text`` rows.

        A shorter item is a single window, and an item with no words never matches. With ``slop``,
        the words must appear in order, each matched at its earliest position, with at most ``slop``
        intervening words in total. Each match has ``doc_number``, ``doc_id``, ``item_id``, the
        window's ``item_start``, and the word range ``[start, end)`` in the document.

        Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
        """
        if window_size < 1 or slop < 0:
            raise ValueError("window must be positive, and slack must not be negative")
        items = stage(items.select("item_id", null_to_empty("text")).distinct())
        total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        n_blocks = math.ceil(total_bytes / block_bytes)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_matches = [
            stage(self._search(items.where(block_id == i), window_size, slop))
            for i in range(n_blocks)
        ]
        return reduce(DataFrame.union, block_matches)

    def _search(self, block: DataFrame, window_size: int, slop: int) -> DataFrame:
        spark, items = block.sparkSession, block.toArrow()
        words = Words(pc.ascii_lower(items["text"]), NON_ALPHANUMERIC)
        broadcast_items = spark.sparkContext.broadcast(
            (items["item_id"], words.numbers, words.offsets)
        )
        terms = pa.concat_arrays([pa.array([""]), words.vocabulary])
        terms = pa.table(
            {"term": terms, "number": np.arange(-1, len(words.vocabulary))}
        )
        postings = self.postings.join(
            broadcast(spark.createDataFrame(terms)), "term"
        ).drop("term")

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, term_ids, offsets = broadcast_items.value
            segment = _Segment(pa.Table.from_batches(list(batches)).sort_by("number"))
            for window_starts, doc_idx, starts, ends in segment.matches(
                term_ids, offsets, window_size, slop
            ):
                item_idx = np.searchsorted(offsets, window_starts, "right") - 1
                columns = {
                    "doc_number": segment.number + doc_idx,
                    "doc_id": segment.doc_ids.take(doc_idx),
                    "start": starts,
                    "end": ends,
                    "item_start": window_starts - offsets[item_idx],
                    "item_id": item_ids.take(item_idx).combine_chunks(),
                }
                yield pa.record_batch(columns)

        schema = StructType.fromDDL(
            "doc_number bigint, doc_id bigint, start bigint, end bigint, item_start bigint"
        ).add("item_id", block.schema["item_id"].dataType)
        return postings.groupBy("segment").applyInArrow(search_segment, schema)


class _Segment:
    """One segment's posting lists for the query terms, stored as sorted (term id, position) keys."""

    def __init__(self, postings: pa.Table) -> None:
        self.number = postings["segment"][0].as_py()
        self.doc_ids = postings["doc_ids"][0].values
        self._bounds = lengths_to_offsets(postings["lengths"][0].values.to_numpy())
        gaps, offsets = from_binary_array(postings["gaps"], np.uint32)
        prefix_sums = lengths_to_offsets(gaps)
        bases = np.repeat(
            (postings["number"].to_numpy() << 32) - prefix_sums[offsets[:-1]],
            np.diff(offsets),
        )
        self._keys = np.append(prefix_sums[1:] + bases, 1 << 62)

    def matches(
        self, term_ids: np.ndarray, offsets: np.ndarray, window_size: int, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as (window start in ``term_ids``, document index, start, end)."""
        term_ids = term_ids.astype(np.int64)
        lengths = np.diff(offsets)
        posting_offsets = np.searchsorted(
            self._keys, np.arange(term_ids.max(initial=0) + 2) << 32
        )
        term_freqs = np.diff(posting_offsets).astype(np.int32)[term_ids]
        n_windows = np.maximum(lengths - window_size + 1, lengths > 0)
        window_starts = concat_ranges(offsets[:-1], n_windows)
        sizes = np.repeat(np.minimum(lengths, window_size), n_windows)
        missing_cumsum = lengths_to_offsets(term_freqs == 0)
        has_all_terms = (
            missing_cumsum[window_starts + sizes] == missing_cumsum[window_starts]
        )
        window_starts = window_starts[has_all_terms]
        sizes = sizes[has_all_terms]

        # Pad short windows by repeating the last word, so that all have the same number of columns.
        windows = window_starts[:, None] + np.minimum(
            np.arange(window_size), sizes[:, None] - 1
        )
        windows = np.take_along_axis(windows, np.argsort(term_freqs[windows]), axis=1)
        min_freqs = term_freqs[windows[:, 0]]
        for chunk in iter_row_slices(
            lengths_to_offsets(min_freqs), _CANDIDATES_PER_CHUNK // (slop + 1) + 1
        ):
            window_idx = np.repeat(np.arange(chunk.start, chunk.stop), min_freqs[chunk])
            starts = (
                self._keys[
                    concat_ranges(
                        posting_offsets[term_ids[windows[chunk, 0]]], min_freqs[chunk]
                    )
                ]
                & _POSITION_MASK
            )
            starts -= windows[window_idx, 0] - window_starts[window_idx]
            for rank in range(1, window_size):
                word_idx = windows[window_idx, rank]
                expected_pos = starts + word_idx - window_starts[window_idx]
                within_slop = (
                    self._next(term_ids[word_idx], expected_pos - slop)
                    <= expected_pos + slop
                )
                window_idx = window_idx[within_slop]
                starts = starts[within_slop]
            yield self._followed(
                term_ids, window_starts[window_idx], sizes[window_idx], starts, slop
            )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a large value if none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def _followed(
        self,
        term_ids: np.ndarray,
        window_starts: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates whose words appear in order, within ``slop`` and in one document."""
        ends = starts + sizes
        if slop:
            candidates = [
                np.stack([window_starts, sizes, starts - shift])
                for shift in range(slop + 1)
            ]
            window_starts, sizes, starts = np.unique(np.hstack(candidates), axis=1)
            ends = np.where(
                self._next(term_ids[window_starts], starts) == starts,
                starts + 1,
                _POSITION_MASK,
            )
            for offset in range(1, sizes.max(initial=0)):
                active = np.flatnonzero(
                    (offset < sizes) & (ends - starts <= sizes + slop)
                )
                ends[active] = (
                    self._next(term_ids[window_starts[active] + offset], ends[active])
                    + 1
                )
        doc_idx = np.searchsorted(self._bounds, starts, "right") - 1
        doc_ends = self._bounds.take(doc_idx + 1, mode="clip")
        is_valid = (starts >= 0) & (ends <= doc_ends) & (ends - starts <= sizes + slop)
        doc_starts = self._bounds[doc_idx[is_valid]]
        return (
            window_starts[is_valid],
            doc_idx[is_valid],
            starts[is_valid] - doc_starts,
            ends[is_valid] - doc_starts,
        )
