"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass
from datetime import date
from itertools import groupby
from operator import attrgetter
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from accountlens.jobs import Job, all_jobs, parameters, get_required_parameters, summary
from accountlens.ml.registry import ModelRegistry
from accountlens.reports.access import filter_visible_tables
from accountlens.session import build_session
from accountlens.sources.store import TableStore
from accountlens.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default, the command-line arguments) and run the requested command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("accountlens").setLevel(logging.INFO)
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _describe(all_jobs()[args.job])
    elif args.command == "models":
        models_df = ModelRegistry(TableStore(build_session(), args.target)).entries()
        models_df.select("name", "version", "comment", "metrics.*").show(
            100, False, vertical=True
        )
    else:
        _run_job(all_jobs()[args.job], args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="accountlens", description="Account analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all reports and jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and what can be set"
    )
    models_parser = subparsers.add_parser(
        "models", help="list the registered models and their metrics"
    )
    models_parser.add_argument(
        "--target", required=True, help="folder that the model jobs wrote to"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    run_parser.add_argument(
        "--target", help="folder for the tables that the job writes"
    )
    run_parser.add_argument(
        "--output", help="new Parquet folder for the result; else it is previewed"
    )
    run_parser.add_argument(
        "--user", help="show only the rows that this sales user may see"
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter: text, an ISO date, JSON, or the Parquet path of a DataFrame",
    )
    return parser


def _list_jobs() -> None:
    jobs = sorted(all_jobs().values(), key=attrgetter("__module__", "__name__"))
    for module, module_jobs in groupby(jobs, attrgetter("__module__")):
        print(module)
        for job in module_jobs:
            print(f"  {job.__name__:34}{summary(job)}")


def _describe(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for name, parameter in parameters(job).items():
        print(
            f"  {name}: {'required' if name in get_required_parameters(job) else parameter.default}"
        )


def _run_job(job: Job, args: argparse.Namespace) -> None:
    raw_params = dict(setting.partition("=")[::2] for setting in args.set)
    job_params = parameters(job)
    if ("target" in job_params) != bool(args.target):
        raise SystemExit(
            f"{job.__name__} {'needs' if 'target' in job_params else 'takes no'} --target"
        )
    if unknown := sorted(set(raw_params) - set(job_params)):
        raise SystemExit(f"{job.__name__} has no parameter {', '.join(unknown)}")
    if missing := [
        name for name in get_required_parameters(job) if name not in raw_params
    ]:
        raise SystemExit(f"{job.__name__} needs --set for {', '.join(missing)}")
    if args.user and args.target and "user_id" not in job_params:
        raise SystemExit(
            f"{job.__name__} keeps tables that everyone shares and takes no --user"
        )

    spark = build_session(args.master)
    job_kwargs = {
        name: _parse_argument(spark, value, job_params[name].annotation)
        for name, value in raw_params.items()
    }
    if args.target:
        job_kwargs["target"] = args.target
    source = args.source
    if args.user:
        source = filter_visible_tables(Tables.in_folder(spark, source), args.user)
    result_df = job(spark, source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _parse_argument(spark: SparkSession, value: str, annotation: Any) -> Any:
    param_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if param_type is str or value in get_args(param_type):
        return value
    if param_type is date:
        return date.fromisoformat(value)
    if param_type is DataFrame:
        return spark.read.parquet(value)
    return (
        param_type(**json.loads(value))
        if is_dataclass(param_type)
        else json.loads(value)
    )
