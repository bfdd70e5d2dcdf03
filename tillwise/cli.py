"""Command-line interface for importing or loading CSV files, listing and running jobs, and updating streaming tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import plans
from tillwise.plans.loading import import_exports, load_purchase_log
from tillwise.session import build_session
from tillwise.sources.commits import superseded
from tillwise.sources.tables import Tables
from tillwise.streaming.best_sellers import WeeklyBestSellers
from tillwise.streaming.hit_monitor import HitMonitor
from tillwise.streaming.interactions import InteractionStream
from tillwise.streaming.source import read_purchase_stream

STREAMS = {
    "interactions": InteractionStream,
    "best_sellers": WeeklyBestSellers,
    "hits": HitMonitor,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all modules in `tillwise.plans`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for module in modules
        for name, job in discover_module_jobs(
            importlib.import_module(module.name)
        ).items()
    }


def discover_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if required == ["spark", "data_dir"] and not name.startswith("_"):
            jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    if args.command == "run":
        _run(args, parser)
    elif args.command == "stream":
        _run_stream(args, parser)
    elif args.command == "import":
        import_exports(
            build_session(), args.purchases, args.products, args.households, args.data
        )
    elif args.command == "load":
        load_purchase_log(build_session(), args.purchases, args.output).groupBy(
            "reason"
        ).count().show()
    elif args.command == "superseded":
        for path in superseded(build_session(), args.output):
            print(path)
    else:
        for name, job in discover_jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail recommendation jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every job and what it does")

    import_cmd = commands.add_parser(
        "import", help="turn three CSV exports into a folder of input tables"
    )
    for table in ("purchases", "products", "households"):
        import_cmd.add_argument(
            f"--{table}",
            required=True,
            help=f"headered CSV file or folder of the {table}",
        )
    import_cmd.add_argument("--data", required=True, help="folder for the new tables")

    load_cmd = commands.add_parser(
        "load",
        help="validate CSV files of till lines of any size, and set bad lines aside",
    )
    load_cmd.add_argument(
        "--purchases",
        required=True,
        help="unquoted, headered CSV file, or a folder of them",
    )
    load_cmd.add_argument(
        "--output", required=True, help="folder of the typed table and its quarantine"
    )

    run_cmd = commands.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="job")
    input_group = run_cmd.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help="folder of the input tables")
    input_group.add_argument(
        "--prepared",
        help="output of prepare_retail_tables, for a job that can start from it",
    )
    run_cmd.add_argument(
        "--model", help="folder of a stored re-ranker, for a job that applies one"
    )
    run_cmd.add_argument(
        "--output",
        help="folder for the tables that the job itself stores, such as a model",
    )
    run_cmd.add_argument(
        "--result",
        help="new Parquet folder for the job's result; without it, the first rows are shown",
    )

    stream_cmd = commands.add_parser(
        "stream", help="bring a table up to date with the purchases that have arrived"
    )
    stream_cmd.add_argument("table", choices=STREAMS)
    stream_cmd.add_argument(
        "--source",
        required=True,
        help="folder in which Parquet files of purchases arrive",
    )
    stream_cmd.add_argument(
        "--output",
        required=True,
        help="folder of the table and its progress; a rerun resumes there",
    )
    stream_cmd.add_argument(
        "--data",
        help="folder of candidate_pairs, the served lists whose hits are counted",
    )
    stream_cmd.add_argument(
        "--every",
        help='keep running and look for new files this often, such as "5 minutes"',
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )

    superseded_cmd = commands.add_parser(
        "superseded", help="list the folders of earlier runs that may be removed"
    )
    superseded_cmd.add_argument(
        "--output", required=True, help="folder of a table that is kept current"
    )
    return parser


def _run(args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = discover_jobs()[args.job]
    dir_kwargs = {
        f"{name}_dir": path
        for name in ("model", "output", "prepared")
        if (path := getattr(args, name))
    }
    for unsupported in dir_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{unsupported.removesuffix('_dir')} folder")
    result = job(build_session(), args.data, **dir_kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(30, truncate=60)


def _run_stream(args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    if (args.table == "hits") != bool(args.data):
        parser.error("--data is needed for hits, and only there")
    spark = build_session()
    static_inputs = [Tables(spark, args.data).candidate_pairs] if args.data else []
    job = STREAMS[args.table](spark, args.output, *static_inputs)
    job.start(
        read_purchase_stream(spark, args.source, args.files_per_batch), args.every
    ).awaitTermination()
