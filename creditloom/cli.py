"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from pathlib import Path

from creditloom.jobs import JOB_GROUPS
from creditloom.session import get_or_create_session
from creditloom.sources.warehouse import Connection
from creditloom.sources.workspace import Workspace

JobGroups = Mapping[str, Sequence[Callable]]


def _json_file(path: str):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _connection_file(path: str) -> Connection:
    """Load a connection from a file to keep credentials out of process lists and shell history."""
    properties = _json_file(path)
    return Connection(properties.pop("url"), properties)


_ARGUMENT_PARSERS = {
    dt.date: (dt.date.fromisoformat, "YYYY-MM-DD"),
    Mapping: (_json_file, "JSON_FILE"),
    Connection: (_connection_file, "JSON_FILE"),
}


def build_parser(
    job_groups: JobGroups = JOB_GROUPS, program: str = "creditloom"
) -> argparse.ArgumentParser:
    """Build an argument parser with subcommands derived from job signatures and docstrings."""
    help_sections = [
        f"{group_name}:\n"
        + "".join(f"  {job.__name__:30}{_get_job_summary(job)}\n" for job in jobs)
        for group_name, jobs in job_groups.items()
    ]
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run a job on Spark.",
        epilog="\n".join(help_sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in chain.from_iterable(job_groups.values()):
        subparser = subparsers.add_parser(job.__name__, description=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out-dir", required=True, help="folder for the job's outputs"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "out_dir"):
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected job. If it takes no `out_dir`, save its result under the job name."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    out_dir = options.pop("out_dir")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)

    spark = get_or_create_session()
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, out_dir=out_dir, **options)
    else:
        result = Workspace(spark, out_dir).save(job(spark, **options), job.__name__)
    if num_rows > 0:
        result.show(num_rows)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    param_type = typing.get_origin(param_type) or param_type

    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        converter, metavar = _ARGUMENT_PARSERS.get(param_type, (param_type, None))
        kwargs = {"type": converter, "metavar": metavar}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
