"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from tillwise.cli import discover_module_jobs
from tillwise.llm import queries
from tillwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_module_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="python -m tillwise.llm", description="Run one job over a text corpus."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--result", required=True, help="new Parquet folder for the job's result"
    )
    parser.add_argument(
        "--output",
        help="new folder for what the job stores itself, such as token files",
    )
    args = parser.parse_args(argv)
    spark, job = build_session(), jobs[args.job]
    if job is queries.pseudonymized_texts:
        queries.require_pseudonym_key(spark)
    if args.output and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing but its result")
    job(
        spark, args.data, **({"output_dir": args.output} if args.output else {})
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
