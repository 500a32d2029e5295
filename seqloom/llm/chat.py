r"""Format conversations as training examples using prefix-target expansion.

Each assistant turn produces one example: all preceding turns are the context, and the loss covers
only that reply. A turn is formatted as ``### role: text</turn>`` followed by a newline. Within
roles and texts, delimiter sequences are escaped with a backslash and literal backslashes are
doubled, so ``\### a</turn>`` becomes ``\\#\## a<\/turn>``. This prevents turn injection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from seqloom.llm.tables import null_to_empty

OPENING, SEPARATOR, CLOSING = "### ", ": ", "</turn>\n"
TURNS_PER_TASK = 64

_MARKERS = OPENING + SEPARATOR + CLOSING

# Escaping inserts a backslash after each character matched by these patterns.
_ESCAPED_IN_TEXT = r"\\|#(?=##)|<(?=/turn>)"
_ESCAPED_IN_ROLE = _ESCAPED_IN_TEXT + "|:(?= )"


def expand_conversations(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id, turn, role, text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given as the
    zero-based code point range ``[loss_start, loss_end)``. With ``keep_unanswered``, a conversation
    that does not end in a reply produces an extra example containing all its turns and an empty
    mask, so that no turn is dropped from the output.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Long conversations are not truncated: their examples are generated across
    multiple tasks, but the last one contains the whole conversation and must fit in one row. Other
    columns are ignored, and empty input returns no rows.
    """
    turns = turns.select(
        "conv_id", "turn", null_to_empty("role"), null_to_empty("text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    conversations = (
        turns.repartition("conv_id").groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )

    def format_turn(turn: Column) -> Column:
        role = _escape(turn.role, _ESCAPED_IN_ROLE)
        text = _escape(turn.text, _ESCAPED_IN_TEXT)
        return concat(lit(OPENING), role, lit(SEPARATOR), text, lit(CLOSING))

    targets = _split_long_conversations(
        conversations.withColumn("total", size("turns"))
    ).select(
        "conv_id",
        "turns.role",
        transform("turns", format_turn).alias("lines"),
        "places",
        "total",
    )
    is_target = expr("role[n_turns - 1]") == target_role
    is_last = expr("n_turns = total")
    reply_length = expr("length(lines[n_turns - 1])") - length(
        concat(_escape(lit(target_role), _ESCAPED_IN_ROLE), lit(_MARKERS))
    )
    examples = (
        targets.withColumn("n_turns", explode("places"))
        .where(is_target | (is_last & lit(keep_unanswered)))
        .withColumn("text", expr("array_join(slice(lines, 1, n_turns), '')"))
        .withColumn("loss_end", length("text").cast("bigint") - len(CLOSING))
        .withColumn(
            "loss_start", col("loss_end") - when(is_target, reply_length).otherwise(0)
        )
    )
    n_turns = col("n_turns").cast("bigint")
    return examples.select("conv_id", n_turns, "text", "loss_start", "loss_end")


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(line: Column) -> Column:
        parts = split(substr(line, lit(len(OPENING) + 1)), SEPARATOR, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted_text, CLOSING), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(
        expr("substr(text, int(loss_start) + 1, int(loss_end - loss_start))")
    )


def _escape(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split long conversations and add ``places``, the 1-based turn positions each row expands.

    Output size is quadratic in conversation length, so long ones are spread across tasks in chunks.
    """
    is_short = size("turns") <= TURNS_PER_TASK
    chunk_starts = explode(sequence(lit(1), size("turns"), lit(TURNS_PER_TASK)))
    chunks = conversations.where(~is_short).withColumn("first", chunk_starts)
    chunks = chunks.withColumn(
        "turns", F.slice("turns", 1, col("first") + TURNS_PER_TASK - 1)
    )
    unsplit = conversations.where(is_short).withColumn("first", lit(1))
    combined = unsplit.union(chunks.repartition("conv_id", "first"))
    return combined.withColumn("places", sequence("first", size("turns")))
