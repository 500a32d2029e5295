"""Exact substring deduplication: remove all passages of a given length that repeat in a corpus.

A passage repeats if its suffix shares a prefix of that length with a neighbour in the suffix array,
so only suffixes that start with the same *window* of bytes need to be sorted together. They are
partitioned by the window's *anchor* (minimizer), the smallest hash among its half-length
substrings. Consecutive windows usually share an anchor and are shuffled as one *segment* of text.
Each task sorts the suffixes of its segments with :mod:`seqloom.llm.suffix_sorting`.

A segment whose anchor occurs only once cannot match anything and is pruned before the shuffle.
Identical segments are shuffled once, with a count. If the distinct segments of a hot anchor are
still too large for one task, they are repartitioned by longer anchors, up to the whole window.

The same search finds passages of a given number of words. Its *symbols*, the unit of all offsets
and lengths, are then 64-bit word hashes instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    inline,
    length,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from seqloom.llm.repeated_rows import tallied
from seqloom.llm.suffix_sorting import SuffixSorter
from seqloom.llm.tables import select_id_and_text
from seqloom.llm.vectors import (
    GOLDEN,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    to_binary_array,
)
from seqloom.llm.words import WHITE_SPACE, Words
from seqloom.llm.workspace import Stage, broadcast_if_small, workspace
from seqloom.session import materialize, shuffle_partitions

TASK_BYTES = 1 << 20

_PORTION_BYTES = 8 << 20
_CHUNK_WINDOWS = 1 << 15
_SEGMENT_WINDOWS = 1024


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    anchor: int
    task_bytes: int
    symbol_bytes: int


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    task_bytes: int = TASK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its
    occurrences may be in the same document and may overlap. All occurrences are removed. Each input
    row yields ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end``), and the ``kept`` bytes, which may contain partial UTF-8 characters.

    The byte-level search can miss repeats with short words or different whitespace. If
    ``min_words`` is set, a second search adds ``word_spans``: the maximal ranges of zero-based word
    positions in the input covered by a repeated sequence of that many words. This search splits on
    whitespace, is case-sensitive and removes nothing.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is
    searched in full. Duplicate rows count as repeats of each other. Null and duplicate ids are
    passed through, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    if min_words is not None and min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    owner_key = unhex(md5(concat_ws(" ", "doc_id", xxhash64("text")))).alias("owner")
    texts = select_id_and_text(documents)
    text_bytes = expr("binary(text) AS data")
    distinct_texts = tallied(texts).select(owner_key, text_bytes, "copies")
    spans_by_column = {
        "spans": _find_merged_spans(
            distinct_texts, min_bytes, task_bytes, symbol_bytes=1
        )
    }
    if min_words is not None:
        spans_by_column["word_spans"] = _find_merged_spans(
            _hash_words(distinct_texts), min_words, task_bytes, symbol_bytes=8
        )
    keyed_texts = texts.select("doc_id", owner_key, text_bytes)
    for name, spans in spans_by_column.items():
        keyed_texts = keyed_texts.join(
            spans.withColumnRenamed("spans", name), "owner", "left"
        )
    texts_with_spans = keyed_texts.select(
        "doc_id",
        length("data").cast("bigint").alias("n_bytes"),
        *(coalesce(name, array()).alias(name) for name in spans_by_column),
        col("data").alias("kept"),
    )
    return texts_with_spans.mapInArrow(_remove_spans, texts_with_spans.schema)


def _hash_words(texts: DataFrame) -> DataFrame:
    """Replace ``data`` with its word hashes in each ``owner, data, copies`` row."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", _PORTION_BYTES // 4):
            words = Words(batch["data"], WHITE_SPACE)
            yield batch.set_column(
                1, "data", to_binary_array(words.hashes, words.offsets)
            )

    return texts.mapInArrow(hash_batches, texts.schema)


def _find_merged_spans(
    texts: DataFrame, window: int, task_bytes: int, symbol_bytes: int
) -> DataFrame:
    """Return each owner's maximal spans of repeated windows, omitting owners with none."""
    config = _SearchConfig(window, (window + 1) // 2, task_bytes, symbol_bytes)
    with workspace(texts) as stage:
        return materialize(_merge_spans(_find_repeated_spans(texts, config, stage)))


def _find_repeated_spans(
    texts: DataFrame, config: _SearchConfig, stage: Stage
) -> DataFrame:
    """Find repeated spans, which may overlap, in distinct ``owner, data, copies`` rows."""
    occurrences = stage(_locate_segments(texts, config))
    anchor_flags = occurrences.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) > 1 AS shared")
    )
    shared_anchors = broadcast_if_small(stage(anchor_flags.where("shared")))
    occurrences = stage(occurrences.join(shared_anchors, "anchor", "left_semi"))
    segments = stage(_fetch_segment_bytes(occurrences, texts, config.symbol_bytes))

    size_bytes = F.sum("size") * config.symbol_bytes
    bytes_per_anchor = stage(segments.groupBy("anchor").agg(size_bytes.alias("load")))
    total_bytes, max_bytes = (
        value or 0
        for value in bytes_per_anchor.agg(F.sum("load"), F.max("load")).first()
    )
    n_tasks = max(
        shuffle_partitions(texts.sparkSession), total_bytes // config.task_bytes
    )
    if max_bytes <= 4 * config.task_bytes or config.anchor == config.window:
        spans = _find_repeats_by_sorting(segments, config, n_tasks)
    else:
        hot_anchors = broadcast_if_small(
            bytes_per_anchor.where(col("load") > 4 * config.task_bytes)
        )
        hot_segments = segments.join(hot_anchors, "anchor", "left_semi")
        refined_config = replace(
            config, anchor=(config.anchor + config.window + 1) // 2
        )
        spans = _find_repeats_by_sorting(
            segments.join(hot_anchors, "anchor", "left_anti"), config, n_tasks
        )
        spans = spans.union(
            _find_repeated_spans(
                hot_segments.withColumnRenamed("segment", "owner"),
                refined_config,
                stage,
            )
        )
    occurrence_spans = occurrences.join(stage(spans), "segment")
    return occurrence_spans.selectExpr(
        "owner", "offset + start AS start", "offset + end AS end"
    )


def _select_anchors(
    data: np.ndarray, config: _SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window's last substring hashes to it."""
    span, values = 1, data
    if config.symbol_bytes == 1 and config.anchor >= 8:
        span = 8
        values = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(values + GOLDEN)
    while span < config.anchor:
        step = min(span, config.anchor - span)
        combined_hashes = hashes[:-step] * (GOLDEN + 2 * span)
        combined_hashes += hashes[step:]
        hashes, span = combined_hashes, span + step
    min_hashes = hashes = hashes.view(np.int64)
    while span < config.window:
        step = min(span - config.anchor + 1, config.window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes, min_hashes == hashes[-len(min_hashes) :]


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, config: _SearchConfig
) -> Iterator[tuple]:
    """Yield the runs of consecutive windows that share an anchor, one chunk at a time.

    Each tuple holds the runs' starts, window counts, anchors and recurrence flags. Runs are also
    split where windows start or stop crossing a text boundary.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - config.window + 1]))
    for start in range(0, len(data) - config.window + 1, _CHUNK_WINDOWS):
        anchors, ends_with_anchor = _select_anchors(
            data[start : start + _CHUNK_WINDOWS + config.window - 1], config
        )
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(anchors)]))
            ]
            - start
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        recurs = np.logical_or.reduceat(
            ends_with_anchor & ~is_boundary[:-1], run_bounds[:-1]
        )
        yield start + run_bounds[:-1], np.diff(run_bounds), anchors[
            run_bounds[:-1]
        ], recurs


def _locate_segments(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return each segment's location. A segment can match itself only if its anchor ``recurs``."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", _PORTION_BYTES):
            data, offsets = from_binary_array(batch["data"], f"u{config.symbol_bytes}")
            runs = zip(*_iter_anchor_runs(data, offsets, config), strict=True)
            starts, n_windows, anchors, recurs = map(np.concatenate, runs)
            rows = np.searchsorted(offsets, starts, "right") - 1
            n_segments = -(-n_windows // _SEGMENT_WINDOWS) * (
                starts + config.window <= offsets[rows + 1]
            )
            run_ids = np.repeat(np.arange(len(rows)), n_segments)
            offsets_in_run = concat_ranges(0, n_segments) * _SEGMENT_WINDOWS
            rows = rows[run_ids]
            starts = starts[run_ids] + offsets_in_run
            sizes = (
                np.minimum(n_windows[run_ids] - offsets_in_run, _SEGMENT_WINDOWS)
                + config.window
                - 1
            )
            data_view = memoryview(data)
            slices = map(slice, starts.tolist(), (starts + sizes).tolist())
            columns = {
                "owner": batch["owner"].take(rows),
                "copies": batch["copies"].take(rows),
                "offset": starts - offsets[rows],
                "size": sizes,
                "anchor": anchors[run_ids],
                "recurs": recurs[run_ids],
                "segment": pa.array(
                    [xxhash.xxh3_128_digest(data_view[slc]) for slc in slices]
                ),
            }
            yield pa.record_batch(columns)

    window_bytes = config.window * config.symbol_bytes
    eligible_texts = texts.select("owner", "data", "copies").where(
        length("data") >= window_bytes
    )
    return eligible_texts.mapInArrow(
        segment_batches,
        "owner binary, copies bigint, offset bigint, size bigint, anchor bigint, recurs boolean, "
        "segment binary",
    )


def _fetch_segment_bytes(
    occurrences: DataFrame, texts: DataFrame, symbol_bytes: int
) -> DataFrame:
    """Deduplicate segments and extract the bytes of each from one text that contains it."""
    distinct_segments = occurrences.groupBy("segment", "anchor", "size").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("owner", "offset")).alias("source"),
    )
    segment_ref = struct("segment", "anchor", "size", "copies", "source.offset")
    refs_by_owner = distinct_segments.groupBy("source.owner").agg(
        collect_list(segment_ref).alias("wishes")
    )
    segments_with_text = texts.join(refs_by_owner, "owner").select(
        "data", inline("wishes")
    )
    segment_bytes = expr(
        f"substr(data, int(offset) * {symbol_bytes} + 1, int(size) * {symbol_bytes})"
    )
    return segments_with_text.withColumn("data", segment_bytes).drop("offset")


def _find_repeats_by_sorting(
    segments: DataFrame, config: _SearchConfig, n_tasks: int
) -> DataFrame:
    """Return the spans of repeated windows within each segment.

    A window repeats if its segment has multiple copies or it equals a neighbour in suffix order.
    """
    window = config.window
    symbol_bytes = config.symbol_bytes

    def find_repeats(group: pa.Table) -> pa.Table:
        text, offsets = from_binary_array(group["data"])
        n_windows = np.diff(offsets) // symbol_bytes - window + 1
        starts = concat_ranges(offsets[:-1] // symbol_bytes, n_windows) * symbol_bytes
        is_repeated = np.zeros(len(text), bool)
        sorter = SuffixSorter(text)
        prev_suffix = starts[:0]
        for bucket in sorter.buckets(starts):
            suffixes = np.concatenate([prev_suffix, bucket])
            prev_suffix = bucket[-1:]
            matches = np.flatnonzero(sorter.agree(suffixes, window * symbol_bytes))
            is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
        is_repeated = is_repeated[starts] | np.repeat(
            group["copies"].to_numpy() > 1, n_windows
        )
        window_offsets = lengths_to_offsets(n_windows)
        run_bounds = np.union1d(
            np.flatnonzero(np.diff(is_repeated)) + 1, window_offsets
        )
        low = run_bounds[:-1][is_repeated[run_bounds[:-1]]]
        high = run_bounds[1:][is_repeated[run_bounds[:-1]]]
        rows = np.searchsorted(window_offsets, low, "right") - 1
        spans = {
            "start": low - window_offsets[rows],
            "end": high - window_offsets[rows] + window - 1,
        }
        return pa.table({"segment": group["segment"].take(rows)} | spans)

    task_id = pmod(xxhash64("anchor"), lit(n_tasks)).alias("task")
    grouped = segments.select(task_id, "segment", "copies", "data").groupBy("task")
    return grouped.applyInArrow(
        find_repeats, "segment binary, start bigint, end bigint"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per owner."""
    owner_window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
    runs = spans.withColumn("run", count_if("opens").over(owner_window)).groupBy(
        "owner", "run"
    )
    runs = runs.agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
    return runs.groupBy("owner").agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def drop_spans(data: bytes, spans: list[dict]) -> bytes:
        keep_starts = [0, *(span["end"] for span in spans)]
        keep_ends = [span["start"] for span in spans]
        return b"".join(
            data[slc] for slc in map(slice, keep_starts, [*keep_ends, None])
        )

    for batch in rebatch_by_size(batches, "kept", _PORTION_BYTES):
        kept_bytes = map(
            drop_spans, batch["kept"].to_pylist(), batch["spans"].to_pylist()
        )
        col_idx = batch.schema.get_field_index("kept")
        yield batch.set_column(
            col_idx,
            batch.schema.field(col_idx),
            pa.array(kept_bytes, batch["kept"].type),
        )
