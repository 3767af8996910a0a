"""Run a corpus job on a dataset directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillworks.llm import jobs
from tillworks.scratch import scratch_scope
from tillworks.session import build_session

JOBS = (
    "archived_pages",
    "document_languages",
    "license_scan",
    "main_texts",
    "near_duplicate_groups",
    "nearest_vectors",
    "packed_pieces",
    "quality_verdicts",
    "repeated_passages",
    "source_mix",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tillworks.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="dataset folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--archives", help="a new folder in which archived_pages keeps its files"
    )
    args = parser.parse_args(argv)
    job_kwargs = {"folder": args.archives} if args.job == "archived_pages" else {}
    spark = build_session()
    with scratch_scope(spark):
        getattr(jobs, args.job)(spark, args.data, **job_kwargs).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
