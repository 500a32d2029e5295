"""Test tokenization and packing against the plain tokenizer and a linear first-fit search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from seqloom.llm import queries, token_ids
from seqloom.llm.__main__ import main
from seqloom.llm.packing import assemble_sequences, first_fit, pack_pieces
from seqloom.llm.reports import TOKENIZER, packing_report
from seqloom.llm.token_ids import Encoder, tokenize_to_pieces, resolve_tokenizer_path
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows, prose
from tests.sessions import fail_first_attempt
from tests.tables import read_rows


def reference_token_ids(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 20) == expected


def test_first_fit_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError, match="no bin has room"):
        first_fit([21], 20)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 120)
    encoder = Encoder(resolve_tokenizer_path(name).read_text())
    edge_cases = [
        "",
        "It'S e\u0301 \u0301x ΟΔΟΣ\x1c\u00a0a<|endoftext|>b İ 日本語 12.5\v.",
    ]
    for texts in (
        [""],
        edge_cases,
        [prose(1, 90), *edge_cases],
        [prose(2, 400)],
        [prose(1, 99), " "],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_edge_case_tokens_are_packed_exactly_once_despite_task_failures(spark):
    rows = edge_case_rows(3000)
    pieces_df = tokenize_to_pieces(
        fail_first_attempt(documents(spark, rows)),
        resolve_tokenizer_path(TOKENIZER),
        1,
        64,
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", lit("clashes")), 64, groups=3
    )
    actual = Counter()
    for row in assemble_sequences(packed_df, 64, pad_id=-1).collect():
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )
        assert set(row.input_ids[row.n_tokens :]) <= {-1}
        parts = np.split(row.input_ids[: row.n_tokens], row.offsets[1:])
        actual.update(zip(row.doc_ids, map(tuple, parts), strict=True))
    ids = [(*part, 1) for part in reference_token_ids(text for _, text in rows)]
    assert actual == Counter(
        (row[0], doc_tokens[start : start + 64])
        for row, doc_tokens in zip(rows, ids, strict=True)
        for start in range(0, len(doc_tokens), 64)
    )
    layout_columns = "doc_id", "start", "sequence_id", "offset"
    assert collect_row_counts(packed_df, *layout_columns) == collect_row_counts(
        pack_pieces(pieces_df.repartition(7), 64, 3), *layout_columns
    )


def test_job_packs_all_documents_contiguously_with_low_padding(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    encoded_texts = reference_token_ids(row["text"] for row in rows)
    ids = {
        row["doc_id"]: np.array([*tokens, 1], "<u4")
        for row, tokens in zip(rows, encoded_texts, strict=True)
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, data_dir).orderBy("offset").collect():
        doc_tokens = ids[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(doc_tokens[piece.start :][: piece.length])
        assert (piece.doc_tokens, piece.offset) == (
            len(doc_tokens),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048


def test_written_sequences_match_packing_layout(spark, data_dir, folder):
    main(["training_sequences", "--data", data_dir, "--result", folder.path])
    sequences = dict(
        spark.read.parquet(folder.path).select("sequence_id", "input_ids").collect()
    )
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sequences.keys() == {piece.sequence_id for piece in pieces}
    for piece in pieces:
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        assert zlib.crc32(np.array(ids, "<u4")) == piece.ids_crc32


def test_duplicate_rows_and_ids_do_not_skew_groups(spark):
    rows = [(1, "again")] * 3000 + [(None, f"w{i}") for i in range(3000)]
    pieces_df = tokenize_to_pieces(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 1, 64
    )
    group_sizes = collect_row_counts(
        pack_pieces(pieces_df, 64, groups=10).selectExpr("shiftright(sequence_id, 32)")
    )
    assert group_sizes.total() == len(rows) and max(group_sizes.values()) < 700


def test_empty_input_returns_no_pieces(spark):
    assert packing_report(documents(spark, [])).isEmpty()
