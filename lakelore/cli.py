"""Command-line interface: ``python -m lakelore JOB --data DIR [--output DIR] [options]``."""

import argparse
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from lakelore.plans import (
    answers,
    chats,
    customers,
    documents,
    indexing,
    lake,
    learning,
    prompts,
    sales,
    traces,
    vectors,
)
from lakelore.session import build_session
from lakelore.streaming import jobs as streams

_JOB_MODULES = (
    sales,
    customers,
    lake,
    learning,
    documents,
    vectors,
    indexing,
    answers,
    chats,
    prompts,
    traces,
    streams,
)
_READERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a job's keyword parameter. Objects, such as models, use ``module:name``."""
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _READERS:
        parser.add_argument(
            flag, type=_READERS[param_type], help=f"default: {parameter.default}"
        )
    else:
        parser.add_argument(flag, type=pkgutil.resolve_name, metavar="MODULE:NAME")


def _build_parser(modules: Sequence[types.ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakelore", description="Run a job on Spark.")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job, save=None, rows=20)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, help="result rows to print without --save"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                command.add_argument(
                    "--output", dest="output_dir", help="folder the job writes to"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> None:
    """Run the requested job from ``modules`` and save or print its result."""
    arguments = vars(_build_parser(modules).parse_args(argv))
    job, save_path, num_rows = (arguments.pop(name) for name in ("job", "save", "rows"))
    result = job(build_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
