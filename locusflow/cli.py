"""The command line: list the jobs, run one, or show a table that a job has saved."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from typing import TypeVar

from locusflow.plans.catalog import JOBS
from locusflow.session import build_session
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.sources.service import FetchPolicy, HttpFetcher, ServiceTransport

_Options = TypeVar("_Options", Settings, FetchPolicy)


def _apply_overrides(base: _Options, assignments: Sequence[str]) -> _Options:
    """Copy a dataclass with ``NAME=VALUE`` overrides applied, parsing each as its field's type."""
    defaults, overrides = dataclasses.asdict(base), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"unknown setting {name!r}; choose from {', '.join(defaults)}"
            )
        default = defaults[name]
        if isinstance(default, tuple):
            overrides[name] = tuple(map(type(default[0]), raw_value.split(",")))
        else:
            overrides[name] = type(default)(raw_value)
    return dataclasses.replace(base, **overrides)


def parse_settings(assignments: Sequence[str]) -> Settings:
    """Parse settings such as ``folds=5``, ``test_fraction=0.2`` or ``classes=Asian,African``."""
    return _apply_overrides(DEFAULTS, assignments)


def _job_arguments(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments. Raise ``ValueError`` if options are invalid."""
    job_params = inspect.signature(JOBS[args.job]).parameters
    job_kwargs = {}
    if policy_param := job_params.get("policy"):
        default_policy = (
            FetchPolicy()
            if policy_param.default is policy_param.empty
            else policy_param.default
        )
        job_kwargs["policy"] = _apply_overrides(default_policy, args.set or [])
    elif args.set:
        if "settings" not in job_params:
            raise ValueError(f"{args.job} has no settings")
        job_kwargs["settings"] = parse_settings(args.set)
    if "transport" in job_params:
        if not args.service_url:
            raise ValueError(f"{args.job} needs --service-url")
        job_kwargs["transport"] = ServiceTransport(HttpFetcher(args.service_url))
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="locusflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run a job and print the start of its result"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a folder for the job's tables and for its result"
    )
    run_parser.add_argument(
        "--set", action="append", metavar="NAME=VALUE", help="change a setting"
    )
    run_parser.add_argument(
        "--service-url", help="where records are fetched from, without the id"
    )

    show_parser = subparsers.add_parser(
        "show", help="print the start of a saved Parquet table"
    )
    show_parser.add_argument("output", help="a folder that was given as --output")
    show_parser.add_argument("table", help="the name of a table in it")

    for subparser in (run_parser, show_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "show":
        try:
            result_df = Outputs(build_session(), args.output).read(args.table)
        except FileNotFoundError as exc:
            parser.error(str(exc))
    else:
        try:
            job_kwargs = _job_arguments(args)
        except ValueError as exc:
            parser.error(str(exc))
        spark = build_session()
        result_df = JOBS[args.job](spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df = Outputs(spark, args.output).save(
                f"results/{args.job}", result_df
            )
    result_df.show(args.rows, truncate=60)
