"""Command-line interface: ``erario <name> <data_dir> [options]``.

Every public function in the packages below that takes ``(spark, data_dir)`` is a command, and its
remaining parameters become options. Streaming commands take a landing directory instead.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from erario import jobs, models, quality, reports, streaming
from erario.session import create_session
from erario.sources.raw import RawFolder
from erario.sources.store import TableStore
from erario.streaming.feed import Feed

CommandFn = Callable[..., DataFrame]


def get_commands() -> dict[str, CommandFn]:
    """Discover all command functions and return them keyed by name."""
    commands = {}
    for package in (jobs, streaming, reports, quality, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    params = list(inspect.signature(member).parameters)[:2]
                    is_command = params == ["spark", "data_dir"] or params[:1] == [
                        "feed"
                    ]
                    if is_command and not name.startswith("_"):
                        commands[name] = member
    return commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, optionally save its result, and show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_to = options.pop("save_to")
    limit = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)

    spark = create_session()
    if "landing_dir" in options:
        result = _run_stream(spark, command, **options)
    else:
        result = command(spark, **options)
    if save_to:
        result = TableStore(spark, save_to).overwrite(command.__name__, result)
    result.show(limit, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "erario", description="Municipal public-finance analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_commands().items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_parameter(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save-to", help="also store the result as a table in this folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: 20)"
        )
    return parser


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}"
    if name == "data_dir":
        parser.add_argument(name, help="folder of raw sources, or of built tables")
    elif name == "output_dir":
        parser.add_argument(
            option, help="folder of built tables; without it, a trial run"
        )
    elif name == "feed":
        parser.add_argument("landing_dir", help="folder in which Parquet files arrive")
        parser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        parser.add_argument(
            "--poll-interval", help="such as '1 minute'; default: catch up and end"
        )
    elif name == "forms":
        parser.add_argument("forms", help="raw folder that holds tax_forms")
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        parser.add_argument(
            option, nargs="+", type=arg_type, default=default, help=help_text
        )
    elif name != "spark":
        arg_type = str if default is None else type(default)
        parser.add_argument(option, type=arg_type, default=default, help=help_text)


def _run_stream(
    spark: SparkSession,
    command: CommandFn,
    landing_dir: str,
    files_per_batch: int,
    poll_interval: str | None,
    output_dir: str | None,
    forms: str | None = None,
) -> DataFrame:
    extra_args = [RawFolder(spark, forms).tax_forms()] if forms else []
    return command(
        Feed(spark, landing_dir, files_per_batch, poll_interval),
        *extra_args,
        output_dir,
    )
