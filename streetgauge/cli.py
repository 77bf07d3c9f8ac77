"""Command-line interface: ``python -m streetgauge JOB DATA_DIR [options]``.

Every public function in ``streetgauge.jobs`` is exposed as a subcommand, with its keyword-only arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from streetgauge.functions.clock import to_utc
from streetgauge.jobs import (
    dashboard,
    detection,
    documents,
    ingest,
    models,
    reports,
    rollups,
    spatial,
    streams,
    upkeep,
)
from streetgauge.session import build_session
from streetgauge.sources.warehouse import Warehouse

_JOB_MODULES = (
    ingest,
    rollups,
    upkeep,
    dashboard,
    reports,
    detection,
    documents,
    spatial,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    data_dir = options.pop("data_dir")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("streetgauge").setLevel(logging.INFO)
    spark = build_session()

    if command == "init":
        Warehouse.create(spark, data_dir, options["export"])
    elif command == "superseded":
        print(*Warehouse.open(spark, data_dir).superseded_paths(), sep="\n")
    else:
        save_path = options.pop("save")
        num_rows = options.pop("show")
        result_df = discover_jobs()[command](spark, data_dir, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="streetgauge", description="Spark jobs for a network of city sensors."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="a warehouse, or an export for a dry run"
        )
        return subparser

    add_command("init", "Create a warehouse.").add_argument(
        "--export", help="a folder of tables to start from"
    )
    add_command(
        "superseded",
        "List the paths that no table reads any more, to delete while no job is running.",
    )
    for name, job in discover_jobs().items():
        subparser = add_command(name, inspect.getdoc(job))
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    required=required,
                    help=None if required else f"default: {parameter.default}",
                    **_argparse_options(type_hints[parameter.name]),
                )
    return parser


def _argparse_options(kind: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments. Optional types parse ``none`` as ``None``."""
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(kind) is Literal:
        return {"choices": get_args(kind)}
    if get_origin(kind) is Sequence:
        return {"nargs": "*", **_argparse_options(*get_args(kind))}
    if get_origin(kind) is UnionType:
        parse = _argparse_options(
            next(member for member in get_args(kind) if member is not NoneType)
        )["type"]
        return {"type": lambda text: None if text == "none" else parse(text)}
    return {"type": {datetime: _moment, date: date.fromisoformat}.get(kind, kind)}


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else to_utc(datetime.fromisoformat(text))
