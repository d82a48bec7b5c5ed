"""Command-line interface. Each command's options are derived from the signature of the function it runs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import ANALYSES, LOADS, MODEL_STEPS, STREAMS
from footfall.session import build_session
from footfall.sources.scratch import scratch_scope
from footfall.sources.sinks import print_rows
from footfall.streaming.job import RunOptions, StreamJob

_REQUIRED = inspect.Parameter.empty
_INJECTED_PARAMS = ("spark", "job")


class _TablePath(str):
    """Path to a Parquet table, supplied for a DataFrame parameter."""


def _instant(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


_CONVERTERS = {DataFrame: _TablePath, datetime: _instant}


def _get_cli_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each user-supplied parameter."""
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name not in _INJECTED_PARAMS:
            yield name, type_hints[name], parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add the option for one parameter, or one option per field if it is a dataclass."""
    if dataclasses.is_dataclass(param_type):
        for field, field_type, _ in _get_cli_parameters(param_type):
            _add_option(parser, f"{name}_{field}", field_type, getattr(default, field))
        return
    kwargs = (
        {"required": True}
        if default is _REQUIRED
        else {"default": default, "help": "default: %(default)s"}
    )
    if typing.get_origin(param_type) is tuple:
        kwargs["nargs"] = "*"
    param_type = next(iter(typing.get_args(param_type)), param_type)
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs |= {
            "type": _CONVERTERS.get(param_type, param_type),
            "choices": list(param_type) if issubclass(param_type, StrEnum) else None,
        }
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        _add_option(parser, *parameter)


def _collect_arguments(
    function: Callable, parsed: argparse.Namespace, prefix: str = ""
) -> dict[str, Any]:
    """Build the keyword arguments for ``function`` from the options registered by ``_add_options``."""
    arguments = {}
    for name, param_type, _ in _get_cli_parameters(function):
        if dataclasses.is_dataclass(param_type):
            arguments[name] = param_type(
                **_collect_arguments(param_type, parsed, f"{name}_")
            )
        else:
            arguments[name] = getattr(parsed, prefix + name)
    return arguments


def _add_commands(
    group: argparse.ArgumentParser,
    functions: Sequence[Callable],
    runner: Callable,
    *parents: argparse.ArgumentParser,
) -> None:
    subparsers = group.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        name = function.__name__.removeprefix("run_").replace("_", "-")
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=description, parents=parents
        )
        command.set_defaults(function=function, run=runner)
        _add_options(command, function)


def _stream(
    spark: SparkSession, parsed: argparse.Namespace, arguments: dict[str, Any]
) -> None:
    options = RunOptions(**_collect_arguments(RunOptions, parsed))
    parsed.function(
        StreamJob(spark, parsed.output, parsed.restart, options), **arguments
    )


def _load(
    spark: SparkSession, parsed: argparse.Namespace, arguments: dict[str, Any]
) -> None:
    with scratch_scope(spark):
        parsed.function(spark, **arguments)


def _compute(
    spark: SparkSession, parsed: argparse.Namespace, arguments: dict[str, Any]
) -> None:
    """Call a function that takes either DataFrames or the SparkSession, then write or print its result, if any."""
    tables = {
        name: spark.read.parquet(str(path))
        for name, path in arguments.items()
        if isinstance(path, _TablePath)
    }
    with scratch_scope(spark):
        result = parsed.function(**arguments | (tables or {"spark": spark}))
        if result is None:
            return
        if parsed.output:
            result.write.parquet(parsed.output)
        else:
            print_rows(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``stream NAME``, ``load NAME``, ``analyze NAME`` and ``model NAME``."""
    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    job_options.add_argument(
        "--restart", required=True, help="folder in which the job keeps its progress"
    )
    _add_options(job_options, RunOptions)
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--output", help="new folder for any result, which is otherwise printed"
    )

    parser = argparse.ArgumentParser(
        "footfall", description="Clickstream analytics. Durations are in milliseconds."
    )
    add_group = parser.add_subparsers(required=True).add_parser
    _add_commands(
        add_group("stream", help="run a streaming job"), STREAMS, _stream, job_options
    )
    _add_commands(add_group("load", help="build or update a table"), LOADS, _load)
    _add_commands(
        add_group("analyze", help="analyze the standard tables"),
        ANALYSES,
        _compute,
        result_options,
    )
    _add_commands(
        add_group("model", help="store or apply a model or summary"),
        MODEL_STEPS,
        _compute,
        result_options,
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if ``spark`` is not provided."""
    parser = build_parser()
    parsed = parser.parse_args(argv)
    try:
        arguments = _collect_arguments(parsed.function, parsed)
    except ValueError as error:
        parser.error(str(error))
    parsed.run(spark or build_session(), parsed, arguments)
