"""Run a job against a lake, or a query on an exported dataset."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from cirrolake import jobs
from cirrolake.catalog import QUERIES
from cirrolake.functions.dates import utc_now
from cirrolake.lake import GIB, Lake
from cirrolake.operators.checks import SuiteFailed
from cirrolake.operators.evolution import SchemaViolation
from cirrolake.session import build_session
from cirrolake.sources.datasets import SCHEMAS
from cirrolake.sources.scratch import cleanup_scratch
from cirrolake.sources.tables import Table, VersionUnavailable

log = logging.getLogger(__name__)

JOBS = {
    name.replace("_", "-"): function
    for name, function in vars(jobs).items()
    if inspect.isfunction(function)
    and function.__module__ == jobs.__name__
    and not name.startswith("_")
}

# Maps each job parameter read from Parquet to the table whose schema it uses.
_INPUT_TABLES = {
    "locations": "locations",
    "responses": "api_responses",
    "load_runs": "load_runs",
    "raw": "weather_raw",
}

_OPTIONS = {
    "lake": {"help": "root folder of the lake"},
    "path": {"help": "folder of a table"},
    "locations": {"help": "Parquet path of the registered locations"},
    "responses": {"help": "Parquet path of the service's responses"},
    "load_runs": {"help": "Parquet path of the loader's run log"},
    "raw": {"help": "Parquet path of raw rows"},
    "arrivals": {
        "help": "folder in which Parquet files arrive; raw rows otherwise come from landing"
    },
    "url": {"help": "address of the weather service"},
    "output": {"help": "folder to write to"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO day or time of the run (default: now, in UTC)",
    },
    "lookback_days": {
        "type": int,
        "help": "days up to the cursor to look at again (default: %(default)s)",
    },
    "keep_days": {
        "type": int,
        "help": "keep versions this young (default: %(default)s)",
    },
    "keep_last": {
        "type": int,
        "help": "keep at least this many versions (default: %(default)s)",
    },
    "table": {"help": "name of a table, such as silver"},
    "version": {"type": int, "help": "number of a version that has not expired"},
    "statement": {"help": "such as 'SELECT * FROM gold LIMIT 5'"},
    "rows": {"type": int, "help": "how many rows to show (default: %(default)s)"},
    "interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "incremental": {
        "action": "store_true",
        "help": "recompute only the months that changed",
    },
    "strict": {
        "action": argparse.BooleanOptionalAction,
        "help": "stop at a failed check (the default), or quarantine the failing rows and go on",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a check or test fails, or an input is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"cirrolake {args.command}")
    try:
        if args.command == "query":
            return _run_query(spark, args)
        return _run_job(spark, JOBS[args.command], args)
    except (SuiteFailed, SchemaViolation, VersionUnavailable, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    finally:
        cleanup_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cirrolake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )

    query_parser = subparsers.add_parser(
        "query",
        help="Run a report, or try out a job, on an exported dataset.",
        epilog="\n".join(
            f"{name:26}{function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds each table as <name>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show its first rows)",
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        default = utc_now() if name == "run_time" else parameter.default
        option_kwargs = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **_OPTIONS[name], **option_kwargs
        )
    if "lake" in inspect.signature(job).parameters:
        parser.add_argument(
            "--landing", help="landing folder (default: <lake>/landing)"
        )
        size_kwargs = {"type": int, "default": 0, "required": job is jobs.lay_out}
        parser.add_argument(
            "--expected-gib", help="size of Silver to lay tables out for", **size_kwargs
        )


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> int:
    job_kwargs = {
        name: getattr(args, name) for name in inspect.signature(job).parameters
    }
    if "lake" in job_kwargs:
        job_kwargs["lake"] = Lake(
            spark, args.lake, args.expected_gib * GIB, args.landing
        )
    if "path" in job_kwargs:
        job_kwargs["path"] = Table(spark, args.path)
    for name in job_kwargs.keys() & _INPUT_TABLES:
        job_kwargs[name] = spark.read.schema(SCHEMAS[_INPUT_TABLES[name]]).parquet(
            job_kwargs[name]
        )
    report = job(**job_kwargs)
    if report is not None:
        print(json.dumps(report, default=dataclasses.asdict))
    return 0 if getattr(report, "passed", True) else 1


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return 0
