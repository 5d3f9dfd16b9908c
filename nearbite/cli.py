"""Command-line job runner. Each keyword-only job parameter becomes an option, or one per field for a dataclass."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from nearbite.jobs import Job, all_jobs
from nearbite.models.factor_model import model_paths
from nearbite.sources.outputs import OutputWriter
from nearbite.sources.schemas import SCHEMAS
from nearbite.sources.tables import InputPaths
from nearbite.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nearbite").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"nearbite {args.job}").getOrCreate()
    with scratch_scope():
        run(spark, jobs[args.job], args)


def run(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    model_tables = model_paths(spark, args.model) if args.model else {}
    options = {
        name: _value(name, parameter.default, args)
        for name, parameter in _keyword_only_parameters(job).items()
    }
    result = job(
        spark, InputPaths(args.data, {**model_tables, **dict(args.table)}), **options
    )
    if args.output is None:
        result.show()
        return
    writer = OutputWriter(spark, args.output)
    report = (
        writer.read_report() if "output" in options and writer.is_finished() else {}
    )
    writer.store(result=result)
    writer.report(**{**report, "rows": {**report.get("rows", {}), **writer.row_counts}})


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearbite", description="Restaurant rating analytics and recommendation."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="the folder of the input tables"
        )
        subparser.add_argument(
            "--table",
            metavar="NAME=PATH",
            type=_parse_table_path,
            action="append",
            default=[],
            help="a table from elsewhere",
        )
        subparser.add_argument(
            "--model",
            metavar="FOLDER",
            help="a saved model, in place of the data folder's",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where to write; without it, the first rows are shown",
        )
        for option, (annotation, default) in _job_options(job).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_argparse_kwargs(annotation, default)
            )
    return parser


def _keyword_only_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job, eval_str=True).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _job_options(job: Job) -> dict[str, tuple[Any, Any]]:
    """Map each option name to its type and default. A dataclass field's ``option`` metadata overrides its name."""
    options = {}
    for name, parameter in _keyword_only_parameters(job).items():
        if dataclasses.is_dataclass(parameter.default):
            type_hints = typing.get_type_hints(type(parameter.default))
            for field in dataclasses.fields(parameter.default):
                options[_option_name(field)] = type_hints[field.name], getattr(
                    parameter.default, field.name
                )
        elif name != "output":
            options[name] = parameter.annotation, parameter.default
    return options


def _option_name(field: dataclasses.Field) -> str:
    return field.metadata.get("option", field.name)


def _argparse_kwargs(annotation: Any, default: Any) -> dict[str, Any]:
    kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default, "help": f"[{default}]"}
    )
    if annotation is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    value_type, *_ = typing.get_args(annotation) or [annotation]
    return {
        **kwargs,
        "type": value_type,
        "nargs": "+" if typing.get_origin(annotation) is tuple else None,
    }


def _value(name: str, default: Any, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(default):
        fields = dataclasses.fields(default)
        return type(default)(
            **{field.name: _value(_option_name(field), None, args) for field in fields}
        )
    value = getattr(args, name)
    return tuple(value) if isinstance(value, list) else value


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(SCHEMAS)}"
        )
    return name, path
