"""Parse command-line arguments and run the selected job."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from linetally.cli.commands import COMMANDS, Command
from linetally.cli.inputs import READERS_WITH_SEPARATOR, Input, Reader
from linetally.session import build_session
from linetally.storage import paths
from linetally.storage.scratch import cleaned_up

_OPTION_HELP = {
    "begin": "the first time to count, as yyyy-MM-dd HH:mm:ss",
    "end": "the last time to count",
    "start": "the first hour, such as 2016-09-24T00:00",
    "lenient": "read lines and bounds on the legacy clock",
    "levels": "how many of the highest distinct counts to keep",
    "on_malformed": "whether a malformed line is skipped or stops the job",
    "interval": "keep running, with a batch this often, such as '1 minute'; without it, stop once caught up",
    "trained": "the output folder of an earlier training run",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 0 on success, 1 on job failure, or exit with 2 on a usage error."""
    args = vars(build_parser().parse_args(argv))
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with cleaned_up(spark):
            run(spark, COMMANDS[args["command"]], args)
    except (OSError, ValueError, RuntimeError, PySparkException, Py4JError) as error:
        print(f"linetally {args['command']}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linetally", description="Count words, hits and links in text, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "`")
        presets = "".join(
            f" [{option}={value}]" for option, value in command.preset.items()
        )
        summary = description.splitlines()[0] + presets
        _add_arguments(
            subparsers.add_parser(
                name, help=summary, description=description + presets
            ),
            command,
        )
    return parser


def run(spark: SparkSession, command: Command, args: dict[str, Any]) -> None:
    """Read the command's inputs, run its job, and write the result unless the job writes its own output."""
    job_args = {**args, **command.preset, "spark": spark}
    for name, reader in _get_readers(command).items():
        if input_paths := args[name]:
            for path in input_paths:
                paths.require_disjoint(spark, path, args["output"])
            job_args[name] = reader(
                Input(spark, input_paths, args["tables"], args.get("sep", ","))
            )
    parameters = inspect.signature(command.job).parameters
    result = command.job(**{name: job_args[name] for name in parameters})
    if "output" not in parameters:
        command.write(result, args["output"])


def _get_readers(command: Command) -> dict[str, Reader]:
    first_parameter = next(iter(inspect.signature(command.job).parameters))
    return {first_parameter: command.read, **command.also_read} if command.read else {}


def _add_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    readers = _get_readers(command)
    for name, parameter in inspect.signature(command.job).parameters.items():
        flag = "--" + name.replace("_", "-")
        required = parameter.default is parameter.empty
        if name in command.also_read:
            parser.add_argument(
                flag,
                nargs="+",
                metavar="PATH",
                required=required,
                help=readers[name].__doc__,
            )
        elif name in readers:
            parser.add_argument(
                name, nargs="+", metavar="INPUT", help=readers[name].__doc__
            )
        elif name not in {"spark", "output", *command.preset}:
            default = None if required else parameter.default
            help_text = _OPTION_HELP.get(name, "") + (
                f" (default: {default})" if default else ""
            )
            parser.add_argument(
                flag,
                required=required,
                default=default,
                help=help_text,
                **_get_argparse_kwargs(parameter.annotation),
            )
    parser.add_argument("output", metavar="OUTPUT", help="the folder to write to")
    if readers:
        parser.add_argument(
            "--tables",
            action="store_true",
            help="the inputs are Parquet tables instead of text",
        )
    if command.read in READERS_WITH_SEPARATOR:
        parser.add_argument(
            "--sep",
            default=",",
            help="what stands between key and value; default: a comma",
        )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}
