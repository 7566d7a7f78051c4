"""Run a query on a data directory, or a recurring job with custom input and output paths."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from priceloom import commands
from priceloom.session import build_session
from priceloom.sources.formats import PARQUET
from priceloom.sources.scratch import OUTPUT_FOLDER_SETTING

QUERY_PACKAGES = "pricing marketplace orders catalog lake feed streaming cdc crawl logs stats models search".split()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each query package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"priceloom.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        query.__name__: query
        for module in modules
        for query in _get_public_functions(module)
    }


def queries() -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def run(
    query: str, data_dir: str, output: str | None = None, keep: str | None = None
) -> None:
    """Run a query and show its first rows, or write all rows to OUTPUT. Intermediate tables are retained under KEEP."""
    registry = discover_queries()
    if query not in registry:
        raise SystemExit(
            f"there is no query {query!r}; the command 'queries' lists them"
        )
    result = registry[query](
        build_session(settings={OUTPUT_FOLDER_SETTING: keep} if keep else None),
        data_dir,
    )
    if output:
        PARQUET.write(result, output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Each command's required parameters become positional arguments, and the rest become options."""
    parser = argparse.ArgumentParser(prog="priceloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (queries, run, *_get_public_functions(commands)):
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            flag = (
                parameter.name
                if parameter.default is parameter.empty
                else f"--{parameter.name.replace('_', '-')}"
            )
            if value_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag, type=date.fromisoformat if value_type is date else value_type
                )
    args = vars(parser.parse_args(argv))
    args.pop("command")(**args)


def _get_public_functions(module: ModuleType) -> list[Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]
