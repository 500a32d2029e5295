"""Chat formatting, by hand and by round trip. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter

from seqloom.llm.__main__ import main
from seqloom.llm.chat import expand_conversations, extract_trained_text
from seqloom.llm.reports import chat_report
from seqloom.llm.tables import SCHEMAS
from tests.llm.corpora import collect_row_counts, table
from tests.tables import read_rows

TEXT_FRAGMENTS = [
    "#",
    "##",
    "### ",
    "\\",
    "</turn>",
    "<",
    "/turn>",
    "\n",
    ": ",
    ":",
    " ",
    "a",
    "😀",
    "$1",
]


def make_turns_df(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_include_context_and_limit_loss_to_reply(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "Yo"),
        ("user", r"\###"),
        ("assistant", "</turn>"),
    ]
    rows = [
        (1, position, *turn) for position, turn in enumerate([*turns, ("user", "Bye")])
    ]
    examples_df = expand_conversations(
        make_turns_df(spark, [*rows[::-1], (2, 0, "user", "unanswered")])
    )
    first, second = examples_df.orderBy("n_turns").collect()
    assert first.text == "### user: Hi</turn>\n### assistant: Yo</turn>\n"
    assert second.text == first.text + (
        r"### user: \\#\##</turn>" "\n" r"### assistant: <\/turn></turn>" "\n"
    )
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["Yo", r"<\/turn>"]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            rng.choice([None, *range(60), *[7] * 30]),
            rng.choice([None, *range(9)]),
            rng.choice(["assistant", "assistant", "user", None, random_text()]),
            rng.choice([None, random_text(), random_text(), random_text()]),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:40],
        (99, 0, "assistant", "long " * 200_000),
        (98, 0, "user", "unanswered"),
    ]

    def build_expected_row(conv_id):
        turns = [row for row in rows if row[0] == conv_id]
        turns = [
            (turn is None, turn or 0, role or "", text or "")
            for _, turn, role, text in turns
        ]
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = [text for role, text in turns if role == "assistant"]
        trained_text = "".join(replies)
        num_examples = len(replies) + (turns[-1][0] != "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(trained_text),
            sha256(trained_text),
            num_examples,
        )

    report_df = chat_report(make_turns_df(spark, rows)).drop("formatted_chars")
    assert collect_row_counts(report_df) == {
        build_expected_row(conv_id): 1 for conv_id in {row[0] for row in rows}
    }


def test_job_writes_one_example_per_reply(spark, data_dir, folder):
    main(["chat_examples", "--data", data_dir, "--result", folder.path])
    replies = [
        row
        for row in read_rows(data_dir, "conversations")
        if row["role"] == "assistant"
    ]
    result_df = spark.read.parquet(folder.path).select(
        "conv_id", extract_trained_text().alias("reply")
    )
    assert collect_row_counts(result_df) == Counter(
        (row["conv_id"], row["text"] or "") for row in replies
    )


def test_empty_input_returns_no_examples(spark):
    assert chat_report(make_turns_df(spark, [])).isEmpty()
