"""Command-line interface with one subcommand per job and one flag per job option."""

from __future__ import annotations

import inspect
import json
import os
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime, time
from enum import Enum
from typing import Any

from stationcast.functions.clock import current_local_time
from stationcast.horizons import HORIZONS, Horizon
from stationcast.jobs import discover_jobs
from stationcast.operators.forecasting import NotEnoughData
from stationcast.session import build_session
from stationcast.sources.database import Database
from stationcast.sources.named_tables import append_by_name

# Read credentials from environment variables to keep them out of process listings.
_CREDENTIALS = {"user": "STATIONCAST_DB_USER", "password": "STATIONCAST_DB_PASSWORD"}


def _parse_horizon(name: str) -> Horizon:
    horizons_by_name = {horizon.name: horizon for horizon in HORIZONS}
    if name not in horizons_by_name:
        raise ArgumentTypeError(f"choose from {', '.join(horizons_by_name)}")
    return horizons_by_name[name]


def _parse_database(url: str) -> Database:
    return Database(
        url,
        {
            option: os.environ[env_var]
            for option, env_var in _CREDENTIALS.items()
            if env_var in os.environ
        },
    )


# (parser, metavar) for options whose type cannot be inferred from their default value.
_READERS: dict[str, tuple[Callable[[str], Any], str]] = {
    "as_of": (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    "daily_at": (time.fromisoformat, "HH:MM"),
    "horizon": (_parse_horizon, "|".join(horizon.name for horizon in HORIZONS)),
    "database": (_parse_database, "JDBC_URL"),
    "codes": (json.loads, "JSON"),
    "files_per_batch": (int, "N"),
    "sources": (json.loads, "JSON"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and print or write its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        options = get_job_options(args)
    except ValueError as exc:
        parser.error(str(exc))
    try:
        result_df = args.job(build_session(), args.data_dir, args.location, **options)
    except (FileNotFoundError, NotEnoughData) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")
    if args.output:
        result_df.write.parquet(args.output)
    elif args.append_to:
        append_by_name(result_df, args.append_to)
    elif args.show:
        result_df.show(args.show)


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Each field of a settings dataclass gets its own flag."""
    parser = ArgumentParser(
        prog="stationcast", description="Bike-share availability on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="folder of the input tables, or catalog:NAMESPACE; only read",
        )
        subparser.add_argument(
            "location",
            nargs="?",
            help="warehouse folder; without it, writes go to a scratch folder",
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output",
            metavar="FOLDER",
            help="store the result as Parquet in this new folder",
        )
        output_group.add_argument(
            "--append-to",
            metavar="TABLE",
            help="append the result to this table of Spark's catalog",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        for option, default in _get_job_defaults(job).items():
            _add_flags(subparser, option, default, subparser.add_argument)
    return parser


def get_job_options(args: Namespace) -> dict[str, Any]:
    """Return the keyword arguments for the selected job."""
    return {
        name: _resolve_option_value(args, name, default)
        for name, default in _get_job_defaults(args.job).items()
    }


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return the job's options and their defaults. In the CLI, ``as_of`` defaults to the current time."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    return {
        name: current_local_time() if name == "as_of" else default
        for name, default in defaults.items()
    }


def _get_settings_fields(name: str, value: Any) -> dict[str, Any]:
    """Return the fields of ``value`` if it is a settings dataclass, otherwise an empty dict."""
    if name in _READERS or not is_dataclass(value):
        return {}
    return {field.name: getattr(value, field.name) for field in fields(value)}


def _add_flags(
    subparser: ArgumentParser,
    name: str,
    default: Any,
    add_argument: Callable[..., object],
) -> None:
    flag = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    if settings := _get_settings_fields(name, default):
        group = subparser.add_argument_group(name, inspect.getdoc(default))
        for setting, value in settings.items():
            _add_flags(subparser, setting, value, group.add_argument)
    elif name in _READERS:
        parse, metavar = _READERS[name]
        add_argument(flag, type=parse, metavar=metavar, required=required)
    elif isinstance(default, Enum):
        metavar = "|".join(choice.value for choice in type(default))
        add_argument(
            flag, type=type(default), metavar=metavar, help=f"default: {default.value}"
        )
    elif default is None or required:
        add_argument(flag, metavar="TEXT", required=required)
    else:
        add_argument(flag, type=type(default), metavar="N", help=f"default: {default}")


def _resolve_option_value(args: Namespace, name: str, default: Any) -> Any:
    if settings := _get_settings_fields(name, default):
        return replace(
            default,
            **{
                setting: _resolve_option_value(args, setting, value)
                for setting, value in settings.items()
            },
        )
    cli_value = getattr(args, name)
    return default if cli_value is None else cli_value
