"""Command-line interface for listing, describing and running jobs."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyfold import plans, streaming
from tallyfold.session import create_spark_session
from tallyfold.sources.tables import Output


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    listings = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = [
        importlib.import_module(module.name)
        for listing in listings
        for module in listing
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser("describe", help="explain a job").add_argument(
        "job", choices=job_names, metavar="JOB"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for the job's tables; a plain report is stored as `result`",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        dest="settings",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    run_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the CLI. `jobs` defaults to the result of `get_all_jobs`."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "",
            *(f"  {name} = {value!r}" for name, value in defaults.items()),
            sep="\n",
        )
        return

    settings = dict(args.settings)
    if unknown_settings := settings.keys() - defaults.keys():
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown_settings))}")
    writes_tables = "output_dir" in defaults
    if writes_tables and args.output:
        settings["output_dir"] = args.output
    spark = create_spark_session(args.local)
    result_df = job(spark, args.data, **settings)
    if args.output and not writes_tables:
        result_df = Output(spark, args.output).replace("result", result_df)
    if args.show:
        result_df.show(args.show)
