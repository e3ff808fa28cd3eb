"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from callmetrics.catalog import COMMANDS, Job, get_job_summary
from callmetrics.session import build_session
from callmetrics.streaming.runner import TriggerConfig

JobsByCategory = Mapping[str, Mapping[str, Job]]


def time_or_now(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


_PARSERS = {date: date.fromisoformat, datetime: time_or_now}

_HELP = {
    "output_dir": "folder for the job's tables; without it they are discarded at the end",
    "later_dir": "folder of the tables to compare with",
    "text_format": "csv or json (default: %(default)s)",
    "load_time": "what omitted timestamps become (default: %(default)s)",
    "run_time": "the time to record for the change (default: %(default)s)",
}


def _format_job_list(subjects: JobsByCategory) -> str:
    return "\n\n".join(
        "\n".join(
            [
                f"{category}:",
                *(f"  {name:<31} {get_job_summary(job)}" for name, job in jobs.items()),
            ]
        )
        for category, jobs in subjects.items()
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="store the result instead of showing it"
    )
    parser.add_argument("--format", default="parquet", help="Spark format for --save")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
            parser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            continue
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS.get(arg_type, arg_type),
            default="now" if parameter.annotation is datetime else parameter.default,
            required=parameter.default is parameter.empty,
            help=_HELP.get(name, "default: %(default)s"),
        )


def build_parser(subjects: JobsByCategory = COMMANDS) -> argparse.ArgumentParser:
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="callmetrics", epilog=_format_job_list(subjects), **parser_kwargs
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see below"
    )
    for jobs in subjects.values():
        for name, job in jobs.items():
            subparser = subparsers.add_parser(
                name, description=inspect.getdoc(job), **parser_kwargs
            )
            subparser.set_defaults(run=job)
            _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: JobsByCategory = COMMANDS
) -> None:
    options = vars(build_parser(subjects).parse_args(argv))
    name, save_path, file_format, num_rows = (
        options.pop(key) for key in ("job", "save", "format", "rows")
    )
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    result = options.pop("run")(build_session(f"callmetrics {name}"), **options)
    if save_path:
        result.write.save(save_path, format=file_format, header=True)
    else:
        result.show(num_rows, truncate=40)
