"""Command-line interface for running jobs. Arguments are derived from each job's signature."""

import argparse
import inspect
import json
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from recordloom.jobs import Job, discover_jobs
from recordloom.session import build_session, local_settings


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job, then write its result to Parquet or print it."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, cores, result_dir, num_rows = (
        options.pop(name) for name in ("job", "local", "result_dir", "show")
    )
    spark = (
        build_session(f"local[{cores}]", local_settings(cores))
        if cores
        else build_session()
    )
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in ``recordloom.jobs``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local",
        type=int,
        nargs="?",
        const=os.cpu_count(),
        help="run here, on so many cores",
    )
    common_parser.add_argument(
        "--result-dir", help="write the job's result to this new folder, as Parquet"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print if the result is not written",
    )

    parser = argparse.ArgumentParser(prog="recordloom", description="Run a Spark job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    **_argparse_options(parameter.annotation),
                )
    return parser


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bytes:
        # Read secrets from files, because command-line arguments are visible to other users on the host.
        return {
            "type": lambda path: Path(path).read_bytes(),
            "metavar": "FILE",
            "help": "a file that holds the key",
        }
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return {
            "type": get_args(annotation)[0],
            "nargs": "+",
            "help": "default: %(default)s",
        }
    return {
        "type": _parse_timestamp if annotation is datetime else annotation,
        "help": "default: %(default)s",
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
