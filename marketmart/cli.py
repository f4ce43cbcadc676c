"""The command line: ``python -m marketmart JOB INPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import typing
from collections.abc import Sequence

from marketmart.jobs import JOBS
from marketmart.session import open_session


def build_parser() -> argparse.ArgumentParser:
    """A parser with a command per job, whose options are the job's own parameters."""
    parser = argparse.ArgumentParser(prog="marketmart")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        purpose = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=purpose.splitlines()[0], description=purpose
        )
        command.add_argument("input_dir", help="the folder of the staging tables")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        types = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            hint = types[parameter.name]
            required = parameter.default is parameter.empty
            kind, *_ = typing.get_args(hint) or [hint]
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=dt.date.fromisoformat if kind is dt.date else kind,
                nargs="+" if typing.get_origin(hint) is Sequence else None,
                required=required,
                default=parameter.default,
                help="required" if required else "default: %(default)s",
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and write its result or show the first rows of it."""
    options = vars(build_parser().parse_args(arguments))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    result = job(open_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
