"""Checksummed summaries of large operator outputs, compact enough to store and compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from seqloom.llm.chat import expand_conversations, parse_turns, extract_trained_text
from seqloom.llm.packing import estimate_group_count, pack_pieces
from seqloom.llm.token_ids import tokenize_to_pieces, resolve_tokenizer_path
from seqloom.llm.workspace import computed

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048


def tokenize_with_defaults(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the tokenizer and sequence length used by the predefined jobs."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokenize_to_pieces(documents, tokenizer_path, END_ID, SEQUENCE_LENGTH)


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and a CRC-32 of its ids."""
    pieces = tokenize_with_defaults(documents, tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "salt",
    )
    return computed(
        pack_pieces(pieces, SEQUENCE_LENGTH, estimate_group_count(documents)).drop(
            "salt"
        )
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format each conversation, then summarize the turns and trained text parsed from its examples.

    ``turns_sha256`` hashes the role and text of every turn, each terminated by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the text selected by the loss masks, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    examples = expand_conversations(turns, keep_unanswered=True)
    replies = sort_array(
        collect_list(struct("n_turns", extract_trained_text().alias("reply")))
    )
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies["reply"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
