"""Command-line interface: ``python -m carerota JOB --source FOLDER [--target FOLDER] [options]``.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import UnionType

from carerota.registry import Job, all_jobs
from carerota.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


class _KeyValues(argparse.Action):
    """Collects repeated ``KEY=VALUE`` options into a dictionary."""

    def __call__(self, parser, namespace, text, option_string=None):
        key, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all registered jobs."""
    parser = argparse.ArgumentParser(
        "carerota", description="Runs one Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in (jobs or all_jobs()).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, function)
        subparser.add_argument(
            "--result", metavar="FOLDER", help="write the returned rows here as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print this many of them",
        )
        subparser.add_argument(
            "--conf", action=_KeyValues, metavar="KEY=VALUE", help="a Spark setting"
        )
        subparser.set_defaults(function=function)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    function = options.pop("function")
    result_path = options.pop("result")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carerota").setLevel(logging.INFO)
    spark = build_session(f"carerota {function.__name__}", options.pop("conf"))
    result_df = function(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(show_limit, truncate=60)


def _add_job_options(parser: argparse.ArgumentParser, function: Job) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        if parameter.name == "source":
            help_text = "a folder of tables or a job's target; if repeated, the first with a table wins"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                action="append",
                required=required,
                metavar="FOLDER",
                help=help_text,
            )
        elif parameter.name == "target":
            parser.add_argument(
                flag,
                required=True,
                metavar="FOLDER",
                help="where the job writes its tables",
            )
        elif typing.get_origin(param_type) is Mapping:
            parser.add_argument(
                flag, action=_KeyValues, metavar="KEY=VALUE", help="may be repeated"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=param_type, required=True)
        else:
            converter = _PARSERS.get(param_type, param_type)
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
