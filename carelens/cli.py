"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from carelens.codes import LOCAL_ZONE
from carelens.documents.search import read_searches
from carelens.jobs import JOBS
from carelens.privacy.policy import read_policy
from carelens.session import build_session
from carelens.sources.sinks import replace_table
from carelens.streaming.runner import AVAILABLE_NOW, Pace

# Option parsers by type annotation. Parameters of other types are only available to Python callers.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def _read_secret(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()


def _read_properties(path: str) -> dict[str, str]:
    lines = (
        line.partition("=")
        for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return {
        name.strip(): value.strip()
        for name, separator, value in lines
        if separator and not name.startswith("#")
    }


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    now = datetime.now(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None, microsecond=0)
    time_defaults = {"run_date": now.date(), "run_time": now}
    parser.add_argument(
        "data_dir",
        nargs="+",
        help="the folder of input tables, or several, newest first",
    )
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    output_parameter = parameters.pop("output_dir", None)
    is_required = (
        output_parameter is not None
        and output_parameter.default is output_parameter.empty
    )
    parser.add_argument(
        "--output-dir", required=is_required, help="where to store the results"
    )
    for name, parameter in parameters.items():
        option = "--" + name.replace("_", "-")
        if name == "secret":
            parser.add_argument(
                "--secret-file",
                dest=name,
                type=_read_secret,
                help="a file that holds the secret",
            )
        elif name == "policy":
            help_text = (
                "a JSON list of rules, each with kind, path, action and perhaps fields"
            )
            parser.add_argument(
                "--policy-file",
                dest=name,
                type=read_policy,
                default=parameter.default,
                help=help_text,
            )
        elif name == "searches":
            help_text = "a JSON list of searches, each with name, patterns and show"
            parser.add_argument(
                "--search-file",
                dest=name,
                type=read_searches,
                default=parameter.default,
                help=help_text,
            )
        elif parameter.annotation == Sequence[str]:
            parser.add_argument(
                option,
                nargs="+",
                default=parameter.default,
                help=f"default: {parameter.default}",
            )
        elif name == "jdbc_options":
            help_text = (
                "a file of name=value lines, such as user, password and numPartitions"
            )
            parser.add_argument(
                "--jdbc-options-file",
                dest=name,
                type=_read_properties,
                default={},
                help=help_text,
            )
            parser.add_argument(
                "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            parser.add_argument(
                "--poll-seconds",
                type=int,
                help="keep running, and look for new files this often",
            )
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                option, type=_PARSERS[parameter.annotation], required=True
            )
        elif parameter.annotation in _PARSERS:
            default = time_defaults.get(name, parameter.default)
            parse = _PARSERS[parameter.annotation]
            parser.add_argument(
                option, type=parse, default=default, help=f"default: {default}"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carelens", description="Spark jobs for a child immunisation register."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carelens").setLevel(logging.INFO)
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    parameters = inspect.signature(job).parameters
    if len(arguments["data_dir"]) == 1:
        (arguments["data_dir"],) = arguments["data_dir"]
    if "pace" in parameters:
        arguments["pace"] = Pace(
            arguments.pop("files_per_batch"), arguments.pop("poll_seconds")
        )
    if "jdbc_options" in parameters:
        arguments["jdbc_options"] |= dict(
            option.split("=", 1) for option in arguments.pop("jdbc_option")
        )
    # If a job does not write its own output, its result is written to a table named after the job.
    result_dir = None if "output_dir" in parameters else arguments.pop("output_dir")

    result = job(build_session(), **arguments)
    if result_dir:
        result = replace_table(result, result_dir, job.__name__)
    result.show()
