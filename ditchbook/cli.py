"""Command-line interface: ``ditchbook JOB DATA_DIR [options]``, one option per job parameter."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from ditchbook.jobs import discover_jobs
from ditchbook.session import build_session
from ditchbook.streaming.runner import TriggerConfig

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    if "poll_every" in options:
        options["pace"] = TriggerConfig(
            options.pop("max_files"), poll_every=options.pop("poll_every")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ditchbook").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=40)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``45s``, ``30m``, ``168h`` or ``7d``."""
    match = re.fullmatch(r"([0-9.]+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ditchbook")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--save-to", help="new folder for the returned rows, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--max-files", type=int, help="most files in one micro-batch"
        )
        parser.add_argument(
            "--poll-every", type=duration, help="keep running, such as every 30s"
        )
    elif parameter.name == "now":
        parser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="the run's clock",
        )
    else:
        value_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={datetime: datetime.fromisoformat, timedelta: duration}.get(
                value_type, value_type
            ),
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )
