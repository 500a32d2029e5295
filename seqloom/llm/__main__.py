"""Run a ready-made corpus job, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from seqloom.llm import queries
from seqloom.session import create_session
from seqloom.sources.location import Location

JOBS = {
    job.__name__: job
    for job in (
        queries.archived_captures,
        queries.page_texts,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.packed_pieces,
        queries.training_sequences,
        queries.chat_examples,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m seqloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument("--result", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = create_session(f"seqloom-{args.job}")
    with Location(spark, args.result).publishing() as staging_dir:
        JOBS[args.job](spark, args.data).write.parquet(staging_dir.path)


if __name__ == "__main__":
    main()
