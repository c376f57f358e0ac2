"""The command line. A job's options, defaults and help come from its function's signature and docstring."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from clickweir.jobs import BATCH_JOBS, INPUTS, STREAMING_JOBS, run_batch
from clickweir.session import get_session
from clickweir.sources.lines import INPUT_FORMATS, PARQUET
from clickweir.sources.logs import Period
from clickweir.sources.tables import Output, Table
from clickweir.sources.topics import topic_publish
from clickweir.streaming.run import MODES, LiveRun

UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": MILLISECOND}
# Parameters that the command line builds itself instead of taking them as an option.
INJECTED_PARAMS = ("spark", "run", "output")
# Options that mean the same in every job that has them.
OPTION_HELP = {
    name: f"file or folder of {log.name}" for name, log in INPUTS.items()
} | {
    "lines": "file or folder of raw lines",
    "broker": "kafka://host:port, or a folder of records",
    "destination": "kafka://host:port, or a folder of records",
    "start": "earliest or latest; counts only for the first run",
    "size": "length of a window",
    "slide": "time between the starts of two windows",
    "n": "length of a ranking",
    "limit": "clicks that pass per user, ad and day",
    "within": "time limit",
    "before": "how far a receipt may precede its payment",
    "after": "how far a receipt may follow its payment",
    "disorder": "how far behind the newest event another may arrive",
    "delay": "how long to wait before a window is first published",
    "lateness": "how long a published window can still be revised",
    "mode": ", ".join(MODES),
    "input_format": ", ".join(INPUT_FORMATS),
}


def duration(text: str) -> timedelta:
    """A length of time such as ``90s``, ``5m`` or ``1h``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 500ms, 90s, 5m, 1h or 7d"
        )
    return int(match[1]) * UNITS[match[2]]


# How the text of an option becomes a parameter of each type. A DataFrame is given as a path.
CONVERTERS = {
    DataFrame: str,
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    timedelta: duration,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
}


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Print the first current rows of a result table."""
    Table(spark, table).read().show(rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clickweir", description="Batch and live analytics on event logs."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add(job: Callable, start: Callable) -> argparse.ArgumentParser:
        about = _format_help(job)
        command = commands.add_parser(
            job.__name__, help=about.splitlines()[0], description=about
        )
        command.set_defaults(start=partial(start, job))
        _add_options(command, job)
        return command

    for job in BATCH_JOBS:
        command = add(job, _start_batch)
        command.add_argument(
            "--output", required=True, help="folder of the result tables"
        )
        command.add_argument("--input-format", choices=INPUT_FORMATS, default=PARQUET)
        command.add_argument(
            "--since",
            type=datetime.fromisoformat,
            help="first event time to read, in UTC",
        )
        command.add_argument(
            "--until", type=datetime.fromisoformat, help="first event time not to read"
        )
    for job in STREAMING_JOBS:
        command = add(job, _start_live)
        command.add_argument(
            "--output",
            required=True,
            help="folder of the result tables and the checkpoint",
        )
        _add_options(
            command.add_argument_group("running", _format_help(LiveRun)), LiveRun
        )
    for tool in (topic_publish, show):
        add(tool, lambda job, spark, options: job(spark, **options))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    start = options.pop("start")
    start(get_session(f"clickweir {options.pop('name')}"), options)


def _start_batch(job: Callable, spark: SparkSession, options: dict) -> None:
    output = Output(spark, options.pop("output"))
    input_format = options.pop("input_format")
    period = Period(options.pop("since"), options.pop("until"))
    run_batch(job, output, options, input_format, period)


def _start_live(job: Callable, spark: SparkSession, options: dict) -> None:
    running = {
        parameter.name: options.pop(parameter.name)
        for parameter in _get_cli_parameters(LiveRun)
    }
    job(LiveRun(Output(spark, options.pop("output")), **running), **options)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in INJECTED_PARAMS
    ]


def _add_options(command, job: Callable) -> None:
    for parameter in _get_cli_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        meaning = OPTION_HELP.get(parameter.name, "")
        if parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif default is parameter.empty:
            command.add_argument(
                flag, type=CONVERTERS[parameter.annotation], required=True, help=meaning
            )
        else:
            about = f"{meaning} (default: {_format_default(default)})"
            command.add_argument(
                flag, type=CONVERTERS[parameter.annotation], default=default, help=about
            )


def _format_help(job: Callable) -> str:
    return inspect.getdoc(job).replace("``", "'")


def _format_default(value: object) -> str:
    if isinstance(value, timedelta):
        return (
            next(
                f"{value // unit}{name}"
                for name, unit in UNITS.items()
                if not value % unit
            )
            if value
            else "0s"
        )
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)
