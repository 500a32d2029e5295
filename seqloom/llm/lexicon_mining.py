"""Mine lexicons of abusive terms in any language from a sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from seqloom.llm.vectors import (
    lengths_to_offsets,
    rebatch_by_size,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from seqloom.llm.voters import (
    STEM_LENGTHS,
    STEM_MARK,
    is_dense,
    extract_stems,
    tokenize_words,
)

MAX_CANDIDATES, CANDIDATES_PER_TEXT = 100_000, 128

_CHUNK_BYTES = 4 << 20


def mine_lexicons(labelled: DataFrame) -> dict[str, list[str]]:
    """Mine ``voters.LEARNED_LEXICONS`` from a persisted sample of ``text`` and boolean ``toxic``.

    Candidates are words and stems that occur mostly in toxic texts. This also includes every rare
    word in a long or heavily duplicated toxic text, so a candidate is *learned* only if it covers
    texts that more frequent candidates do not. Words are learned only from texts that no learned
    stem covers. *Suspect* words only need to meet the frequency and precision thresholds.
    """
    candidates = _select_candidate_terms(labelled)
    terms = candidates["term"].combine_chunks()
    text_ids, term_ids = _find_occurrences(labelled.where("toxic"), terms)
    is_stem = np.asarray(pc.ends_with(terms, STEM_MARK))
    stem_mask = is_stem[term_ids]
    learned_stems = _greedy_set_cover(
        text_ids[stem_mask], term_ids[stem_mask], reasons=1
    )
    word_mask = ~stem_mask & ~np.isin(
        text_ids, text_ids[np.isin(term_ids, learned_stems)]
    )
    selected = {
        "learned_words": _greedy_set_cover(
            text_ids[word_mask], term_ids[word_mask], reasons=2
        ),
        "learned_stems": learned_stems,
        "suspect_words": np.flatnonzero(
            (candidates["toxic"].to_numpy() >= 5) & ~is_stem
        ),
    }
    return {
        name: sorted(terms[i].as_py() for i in indices)
        for name, indices in selected.items()
    }


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the terms and distinct (text, term) index pairs for words and for each stem length.

    Benign words can share a prefix with abusive ones, so a stem counts only if dense in the text.
    """
    words = tokenize_words(texts)
    text_keys = offsets_to_row_indices(words.offsets) << 32
    for forms in (
        words.vocabulary,
        *(extract_stems(words.vocabulary, n) for n in STEM_LENGTHS),
    ):
        encoded = forms.dictionary_encode(null_encoding="encode")
        pairs = np.sort(text_keys | encoded.indices.to_numpy()[words.numbers])
        offsets = run_offsets(pairs)
        pairs = pairs[offsets[:-1]]
        if forms is not words.vocabulary:
            pairs = pairs[
                is_dense(np.diff(offsets), np.diff(words.offsets)[pairs >> 32])
            ]
        used_ids = np.flatnonzero(np.bincount(pairs & 0xFFFFFFFF))
        compact_ids = np.zeros(len(encoded.dictionary), np.int64)
        compact_ids[used_ids] = np.arange(len(used_ids))
        yield encoded.dictionary.take(used_ids), pairs >> 32, compact_ids[
            pairs & 0xFFFFFFFF
        ]


def _select_candidate_terms(labelled: DataFrame) -> pa.Table:
    """Return the top terms that occur mostly in toxic texts, in descending order of frequency."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            for terms, text_ids, term_ids in _extract_terms(batch["text"]):
                toxic_counts = np.bincount(
                    term_ids[np.asarray(batch["toxic"])[text_ids]], minlength=len(terms)
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": toxic_counts,
                        "total": np.bincount(term_ids),
                    }
                )

    counts = labelled.mapInArrow(
        count_terms, "term string, toxic bigint, total bigint"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    counts = counts.where("term IS NOT NULL AND toxic >= 2 AND 5 * toxic >= 4 * total")
    return (
        counts.orderBy(desc("toxic"), "total", desc("term"))
        .limit(MAX_CANDIDATES)
        .toArrow()
    )


def _find_occurrences(
    texts: DataFrame, candidates: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, candidate) index pairs for the top-ranked candidates in each text."""

    def match_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            pairs = []
            for terms, text_ids, term_ids in _extract_terms(batch["text"]):
                ranks = (
                    pc.index_in(terms, candidates).fill_null(-1).to_numpy()[term_ids]
                )
                pairs.append((text_ids << 32 | ranks)[ranks >= 0])
            pairs = np.sort(np.concatenate(pairs))
            offsets = run_offsets(pairs >> 32)
            counts = np.minimum(np.diff(offsets), CANDIDATES_PER_TEXT)
            ranks = pairs[concat_ranges(offsets[:-1], counts)] & 0xFFFFFFFF
            yield pa.record_batch(
                {"found": pa.ListArray.from_arrays(lengths_to_offsets(counts), ranks)}
            )

    matches = (
        texts.mapInArrow(match_candidates, "found array<bigint>")
        .toArrow()["found"]
        .combine_chunks()
    )
    return pc.list_parent_indices(matches).to_numpy(), matches.flatten().to_numpy()


def _greedy_set_cover(
    text_ids: np.ndarray, term_ids: np.ndarray, reasons: int
) -> list[int]:
    """Select, in order, terms found in at least two texts covered fewer than ``reasons`` times."""
    by_term = np.argsort(term_ids)
    coverage = np.zeros(text_ids.max(initial=0) + 1, int)
    selected = []
    for start, end in pairwise(run_offsets(term_ids[by_term])):
        matching_texts = text_ids[by_term[start:end]]
        if np.count_nonzero(coverage[matching_texts] < reasons) >= 2:
            coverage[matching_texts] += 1
            selected.append(term_ids[by_term[start]])
    return selected
