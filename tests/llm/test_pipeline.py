"""The stages together. The documents, their abuse included, are made up for the tests."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import collect_row_counts, documents, edge_case_rows, prose
from tests.tables import snapshot_mtimes, write_rows

QUESTION = prose("question", 30)
STORY = prose("story", 200)
CLEAN_ROWS = [(i, prose(i, 80)) for i in range(60)] + [(100, STORY)]
BAD_ROWS_BY_STAGE = {
    "toxicity": [
        (200 + n, f"{prose(-n, 50)} stupid idiot, worthless moron") for n in range(1, 9)
    ],
    "exact_dedup": [
        (300, STORY.replace(" ", "\n ")),
        (9001, ""),
        (9005, prose("twice", 150)),
    ],
    "near_dedup": [(400, f"{STORY} and more"), (9002, " \t\r\n")],
    "decontamination": [(500, f"{prose('quote', 100)} {QUESTION}")],
}
RETAINED_ROWS = CLEAN_ROWS + [
    row for row in dict.fromkeys(edge_case_rows(3000)) if row[0] not in (9001, 9002)
]


def write_folder(data_dir, rows):
    toxic_docs = dict(BAD_ROWS_BY_STAGE["toxicity"])
    tables = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in toxic_docs)}
            for doc_id, _ in rows[::2]
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}] if rows else [],
    }
    for name, table in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, table)
    return str(data_dir)


def test_each_stage_drops_exactly_its_bad_rows(spark, tmp_path):
    rows = RETAINED_ROWS + [
        row for bad_rows in BAD_ROWS_BY_STAGE.values() for row in bad_rows
    ]
    data_dir = write_folder(tmp_path, rows)
    docs_df = documents(spark, rows)
    remaining = Counter(rows)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        if name in BAD_ROWS_BY_STAGE:
            remaining -= Counter(BAD_ROWS_BY_STAGE[name])
            assert (
                docs_df.columns == columns
                and collect_row_counts(docs_df, "doc_id", "text") == remaining
            ), name
    assert collect_row_counts(docs_df.where("start = 0"), "doc_id") == Counter(
        row[:1] for row in RETAINED_ROWS
    )


def test_empty_corpus_succeeds_and_rerun_skips_completed_stages(
    spark, tmp_path, folder
):
    data_dir = write_folder(tmp_path, [])
    assert corpus_pipeline.run(spark, data_dir, folder.path).isEmpty()
    initial_mtimes = snapshot_mtimes(folder)
    assert "sequence_id" in corpus_pipeline.run(spark, data_dir, folder.path).columns
    assert snapshot_mtimes(folder) == initial_mtimes
