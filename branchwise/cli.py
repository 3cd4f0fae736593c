"""CLI for ``branchwise JOB DATA_DIR [options]``, with one option per job parameter."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Any

from branchwise.jobs import JOBS
from branchwise.session import build_session
from branchwise.sources.warehouse import Warehouse, warehouse_from_file
from branchwise.streaming.results import RESULTS, read_stream_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or read a streaming job's output table, then save or show the result."""
    args = vars(_build_parser().parse_args(argv))
    if job := JOBS.get(args["job"]):
        result_df = job(
            build_session(), args["data_dir"], **_resolve_options(job, args)
        )
    else:
        result_df = read_stream_table(
            build_session(), args["stream"], args["output_dir"]
        )
    if "save" in args:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="branchwise", description="Sponsor-hierarchy analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        return subparser

    for name, job in JOBS.items():
        job_parser = add_command(name, job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        _add_options(job_parser, job)
    stream_parser = add_command("read_stream_table", read_stream_table)
    stream_parser.add_argument("stream", choices=RESULTS, help="the streaming job")
    stream_parser.add_argument("output_dir", help="the folder that it was given")
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_optional_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = _get_argparse_kwargs(parameter.annotation)
            parser.add_argument(flag, help=f"default: {parameter.default}", **kwargs)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` kwargs. Unions use their last non-None type."""
    if typing.get_origin(annotation) in (UnionType, typing.Union):
        annotation = [
            arg for arg in typing.get_args(annotation) if arg is not NoneType
        ][-1]
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in typing.get_args(Warehouse):
        return {"type": warehouse_from_file, "metavar": "JSON_FILE"}
    if not (type_args := typing.get_args(annotation)):
        return {"type": annotation}
    has_fixed_length = typing.get_origin(annotation) is tuple
    return {"type": type_args[0], "nargs": len(type_args) if has_fixed_length else "+"}


def _resolve_options(target: Callable, args: dict[str, Any]) -> dict[str, Any]:
    options = {}
    for parameter in _get_optional_parameters(target):
        if dataclasses.is_dataclass(options_cls := parameter.annotation):
            options[parameter.name] = options_cls(**_resolve_options(options_cls, args))
        elif parameter.name in args:
            options[parameter.name] = args[parameter.name]
    return options


def _get_optional_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]
