"""Small corpora. All their words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seqloom.llm.tables import SCHEMAS
from seqloom.session import create_small_dataframe
from seqloom.sources.tables import table_path

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "bucket copies key kept length node owner payload row score segment size start".split()


def prose(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with extra columns that collide with internal column names."""
    return create_small_dataframe(spark, rows, ddl).withColumns(
        {name: lit("x") for name in COLLIDING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return null, empty, blank and long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "Élan ÉLAN élan\u00a0vital \0 " + "z" * 300),
        (9004, prose("long", long_text_words)),
        *[(9005, prose("twice", 150))] * 2,
        (9006, prose("one", 20)),
        (9006, prose("other", 20)),
        (None, prose("nameless", 20)),
        (-1, "solo"),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(sql))
