"""Command-line interface: one subcommand per job, with an option for each parameter of a supported type."""

import argparse
import dataclasses
import datetime as dt
import inspect
from collections.abc import Callable, Iterable, Sequence

from seasonloom.jobs import discover_jobs
from seasonloom.runtime import get_session
from seasonloom.sources.csv_files import write_csv
from seasonloom.sources.tables import DataFolder


def named_season(text: str) -> tuple[str, int]:
    name, length = text.split("=")
    return name, int(length)


# argparse settings by type annotation. Parameters of other types, such as callables, keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, ...]: {"nargs": "+"},
    tuple[str, ...] | None: {"nargs": "+"},
    tuple[int, ...]: {"type": int, "nargs": "+"},
    tuple[int, ...] | None: {"type": int, "nargs": "+"},
    tuple[float, ...]: {"type": float, "nargs": "+"},
    tuple[tuple[str, int], ...]: {
        "type": named_season,
        "nargs": "+",
        "metavar": "NAME=LENGTH",
    },
}

_OPTION_HELP = {
    "data_dir": "the folder of input tables",
    "csv_dir": "a CSV file with a header, or a folder of them",
    "store_dir": "the folder of stored tables; if optional and left out, a new one under spark.checkpoint.dir",
    "every": 'keep running at this interval, such as "5 minutes", instead of ending with the backlog',
    "multiline": "whether CSV texts may hold line breaks; if not, large files are split over tasks",
    "start": "the first date that counts",
    "end": "the first date that no longer counts",
    "cutoff": "the first date of the holdout",
    "horizon": "how many steps to forecast",
    "seasons": "each baseline's name and season length",
    "zones": "the zones to read, instead of all",
    "sheets": "the names of the sheets to read",
}

# Like streaming jobs, these resume from a previous run's state, which a new store directory would not contain.
_RESUMABLE_JOBS = (
    "csv_to_scores",
    "set_up_raw_store",
    "load_feed_upsert",
    "monthly_summary_refresh",
)


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add one option per supported parameter, expanding a config dataclass into one option per field."""
    parameters = inspect.signature(func).parameters
    is_resumable = "every" in parameters or func.__name__ in _RESUMABLE_JOBS
    for name, parameter in parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            required = parameter.default is parameter.empty or (
                is_resumable and name == "store_dir"
            )
            default_help = (
                ""
                if required or parameter.default is None
                else f" (default: {parameter.default})"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=_OPTION_HELP.get(name, "") + default_help,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build keyword arguments for ``func`` from the options registered by ``_add_options``."""
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **_build_kwargs(parameter.annotation, args)
            )
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            value = getattr(args, name)
            kwargs[name] = tuple(value) if isinstance(value, list) else value
    return kwargs


def configure_job_parser(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Configure ``parser`` with the options that ``run_job`` needs to run ``job``."""
    parser.description = inspect.getdoc(job)
    parser.set_defaults(job=job)
    _add_options(parser, job)
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the configured cluster",
    )


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Iterable[Callable]
) -> list[argparse.ArgumentParser]:
    """Add one subcommand per job and return the subparsers."""
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        configure_job_parser(
            subparsers.add_parser(
                job.__name__, help=inspect.getdoc(job).splitlines()[0]
            ),
            job,
        )
    return list(subparsers.choices.values())


def run_job(args: argparse.Namespace) -> None:
    spark = get_session(args.job.__name__, args.local_cores)
    result_df = args.job(spark, **_build_kwargs(args.job, args))
    if args.output is None:
        result_df.show()
    elif args.format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seasonloom", description="Run a time-series job on Spark."
    )
    for subparser in add_job_subcommands(parser, discover_jobs().values()):
        if "data_dir" in inspect.signature(subparser.get_default("job")).parameters:
            subparser.add_argument(
                "--series",
                nargs="+",
                help="the zones or other series to read, instead of all",
            )
            subparser.add_argument(
                "--multiline",
                help=_OPTION_HELP["multiline"],
                **_ARGPARSE_KWARGS_BY_TYPE[bool],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if "data_dir" in args:
        args.data_dir = DataFolder(args.data_dir, args.series, args.multiline)
    run_job(args)
