"""Build, publish and analyze baseball statistics on Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seasonstats.catalog import CATALOG
from seasonstats.jobs.batters import MODES, run_batter_job
from seasonstats.jobs.stats import run_stats_job
from seasonstats.jobs.versus import run_versus_job
from seasonstats.plans.recipes import PLAN_SPECS
from seasonstats.session import build_session
from seasonstats.sinks.mirror import SourceMirror, StoreMirror
from seasonstats.sinks.store import DocumentStore, Mirror, Publication
from seasonstats.sinks.summaries import changes_by_result_set
from seasonstats.sources.folders import MissingColumnsError
from seasonstats.streaming.runner import Pace

PUBLISHERS = {
    "publish_stats": run_stats_job,
    "publish_versus": run_versus_job,
    "publish_batters": run_batter_job,
}

# Function parameters that are exposed as CLI arguments when a command's signature includes them.
PATH_ARGUMENTS = {
    "data_root": "folder of the raw records",
    "store_root": "folder of the document store",
    "output_root": "folder for the tables that the job keeps",
    "folder": "folder for the stream's tables and checkpoints; use it again to resume",
}
OPTIONS = {
    "season": (
        "--season",
        {"type": int, "help": "the current season (default: %(default)s)"},
    ),
    "mode": (
        "--mode",
        {"choices": MODES, "help": "all history (default) or the current season"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": datetime.fromisoformat,
            "help": "use only rows that landed before this moment",
        },
    ),
    "since": (
        "--since",
        {
            "type": datetime.fromisoformat,
            "help": "the store has all rows from before this moment",
        },
    ),
    "sheets_by_path": (
        "--sheets-by-path",
        {
            "action": "store_true",
            "default": False,
            "help": "choose current sheets by file path",
        },
    ),
}


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_settings_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_mirror_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--mirror-store", metavar="PATH", help="a second store to keep in step"
    )
    group.add_argument(
        "--mirror", metavar="FORMAT", help="a data source to keep in step"
    )
    _add_settings_option(
        parser, "--mirror-option", "option of the data source; may use {container}"
    )
    parser.add_argument(
        "--reader-names",
        action="store_true",
        help="send the data source fields like year and 2B",
    )


def _build_mirror(arguments: Namespace) -> Mirror | None:
    if arguments.mirror:
        return SourceMirror(
            arguments.mirror, dict(arguments.mirror_option), arguments.reader_names
        )
    return StoreMirror(arguments.mirror_store) if arguments.mirror_store else None


def _add_function_arguments(parser: ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in PATH_ARGUMENTS:
            parser.add_argument(name, help=PATH_ARGUMENTS[name])
        elif name in OPTIONS:
            flag, kwargs = OPTIONS[name]
            parser.add_argument(
                flag, dest=name, **{"default": parameter.default, **kwargs}
            )
        elif name == "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
            parser.add_argument(
                "--interval", help='keep running, a batch every e.g. "5 minutes"'
            )
        elif name == "store":
            parser.add_argument("store_root", help=PATH_ARGUMENTS["store_root"])
            _add_mirror_options(parser)
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result as new Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )


def _get_function_kwargs(function: Callable, arguments: Namespace) -> dict[str, object]:
    """Build the keyword arguments for ``function`` from the parsed CLI arguments."""
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "pace" in parameters:
        kwargs["pace"] = Pace(arguments.files_per_batch, arguments.interval)
    return kwargs


def _run(
    function: Callable[..., DataFrame], spark: SparkSession, arguments: Namespace
) -> None:
    _save_or_show(
        function(spark, **_get_function_kwargs(function, arguments)), arguments
    )


def _publish(
    job: Callable[..., list[Publication]], spark: SparkSession, arguments: Namespace
):
    store = DocumentStore(spark, arguments.store_root, _build_mirror(arguments))
    _save_or_show(
        changes_by_result_set(job(store=store, **_get_function_kwargs(job, arguments))),
        arguments,
    )


def _compact_store(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each updated season's revisions into one. Don't run this during a publish."""
    store = DocumentStore(spark, arguments.store_root)
    for result_set in filter(store.holds, PLAN_SPECS):
        store.table(result_set).compact()


def _save_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="seasonstats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, action: Callable
    ) -> ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(action=action)
        _add_settings_option(subparser, "--conf", "a Spark setting")
        return subparser

    for name, job in PUBLISHERS.items():
        _add_function_arguments(add_command(name, job, partial(_publish, job)), job)
    compact_parser = add_command("compact_store", _compact_store, _compact_store)
    compact_parser.add_argument("store_root", help=PATH_ARGUMENTS["store_root"])
    for function in CATALOG:
        _add_function_arguments(
            add_command(function.__name__, function, partial(_run, function)), function
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On missing or malformed input, print a one-line error and return 1."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seasonstats").setLevel(logging.INFO)
    spark = build_session(f"seasonstats {arguments.command}", dict(arguments.conf))
    try:
        arguments.action(spark, arguments)
    except (FileNotFoundError, MissingColumnsError) as error:
        print(f"seasonstats: {error}", file=sys.stderr)
        return 1
    return 0
