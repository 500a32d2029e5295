"""Test the vectorized batch helpers against pure Python results."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seqloom.llm.vectors import (
    from_binary_array,
    factorize_hashes,
    rebatch_by_size,
    to_binary_array,
)
from seqloom.llm.words import WHITE_SPACE, Words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "\0", " ", "\n", "\x1c", "abcdefgh", "q" * 61]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    words = Words(pa.array(["skipped", *texts])[1:], WHITE_SPACE)
    tokens = words.vocabulary.take(words.numbers).to_pylist()
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == expected
    assert len(words.vocabulary) == len(set(tokens))


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([5, 2**63, 3, 5, 2**63 + 1, 3, 4], np.uint64)
    codes, unique_indices = factorize_hashes(hashes)
    assert codes.tolist() == [2, 3, 0, 2, 4, 0, 1]
    assert hashes[unique_indices].tolist() == [3, 4, 5, 2**63, 2**63 + 1]


def test_sliced_binary_array_round_trips():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 3, 5])


def test_rebatch_preserves_rows_and_limits_batch_size_with_oversized_row():
    texts = ["a" * 10] * 10 + ["b" * 500, "", "c"]
    batches = list(rebatch_by_size([pa.record_batch({"text": texts})], "text", 50))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 6
