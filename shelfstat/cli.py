"""Command-line interface: one subcommand per batch or streaming job, plus SQL and named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import SparkSession

from shelfstat import schemas
from shelfstat.models.rating import TOLERANCE
from shelfstat.operators.cleaning import CleaningRules
from shelfstat.operators.crawls import CrawlRules
from shelfstat.operators.listings import Selectors
from shelfstat.operators.reports import books_sql
from shelfstat.plans import (
    analysis,
    cleaning,
    collection,
    full_report,
    incremental,
    learning,
    summaries,
)
from shelfstat.plans.result import JobResult
from shelfstat.queries.index import all_queries
from shelfstat.session import build_session, local_session
from shelfstat.sources.scratch import scratch_scope
from shelfstat.sources.tables import read_table, replace_table
from shelfstat.streaming.collection import CleanBooks, CollectPages, IngestCsvFiles
from shelfstat.streaming.job import StreamJob
from shelfstat.streaming.monitoring import HourlyFetchHealth, ListingEnds
from shelfstat.streaming.reports import CategoryStats, DailyNewBooks, TopPopular


@dataclass(frozen=True)
class CommandSpec:
    """A subcommand definition: its job, positional argument and option names, and settings classes.

    ``show`` is the number of result rows printed by default; 0 if the job prints its own report.
    """

    job: Callable[..., JobResult | StreamJob]
    arguments: Sequence[str]
    options: Sequence[str | type] = ()
    show: int = 20

    def values(self, args: argparse.Namespace) -> dict[str, Any]:
        """Build the job's keyword arguments from the parsed command line."""
        parsed, kwargs = vars(args), {}
        for param in (*self.arguments, *self.options):
            if isinstance(param, str):
                kwargs[param] = parsed[param]
            else:
                kwargs[_SETTINGS_PARAMETERS[param]] = param(
                    *(parsed[f.name] for f in fields(param))
                )
        return kwargs


def run_sql(spark: SparkSession, catalog: str, statement: str) -> JobResult:
    """Run a SQL statement with a stored catalog as the view ``books``."""
    return JobResult(books_sql(read_table(spark, catalog, schemas.BOOKS), statement))


def run_query(spark: SparkSession, query: str, data_dir: str) -> JobResult:
    """Run a named query against a directory of tables."""
    return JobResult(all_queries()[query](spark, data_dir))


_STREAMING_OPTIONS = ("files_per_batch", "bytes_per_batch", "interval")
STREAM_SOURCE_PARAMS = ("inbox", *_STREAMING_OPTIONS)
_CRAWL_ARGS = ("crawl_list", "pages", "output")

COMMANDS = {
    "report": CommandSpec(
        full_report.catalog_report,
        ["pages", "output"],
        ["stage", CleaningRules, Selectors],
        show=0,
    ),
    "collect": CommandSpec(
        collection.collect_raw_books, ["pages", "output"], ["single_file", Selectors]
    ),
    "collect-crawls": CommandSpec(
        collection.collect_crawl_files, _CRAWL_ARGS, [CrawlRules, Selectors]
    ),
    "clean-crawls": CommandSpec(
        collection.crawls_to_clean_csv,
        _CRAWL_ARGS,
        [CrawlRules, Selectors, CleaningRules],
    ),
    "refetch": CommandSpec(
        collection.plan_refetch, _CRAWL_ARGS, [CrawlRules, Selectors]
    ),
    "clean-csv": CommandSpec(
        cleaning.clean_raw_csv,
        ["exports", "output"],
        ["single_file", "multi_line", CleaningRules],
    ),
    "clean": CommandSpec(cleaning.clean_table, ["raw", "output"], [CleaningRules]),
    "works": CommandSpec(
        cleaning.build_work_catalog, ["raw", "output"], [CleaningRules]
    ),
    "rejects": CommandSpec(
        cleaning.quarantine_rejects, ["raw", "output"], [CleaningRules]
    ),
    "export": CommandSpec(
        collection.export_raw_csv, ["raw", "output"], ["single_file"]
    ),
    "publish": CommandSpec(
        cleaning.publish_clean_catalog,
        ["exports", "output"],
        ["multi_line", CleaningRules],
    ),
    "analyze": CommandSpec(
        analysis.analyze_books_csv, ["exports", "output"], ["multi_line"], show=0
    ),
    "print": CommandSpec(analysis.print_analysis_report, ["catalog"], show=0),
    "charts": CommandSpec(
        analysis.build_chart_tables, ["exports", "output"], ["multi_line"]
    ),
    "append": CommandSpec(incremental.append_new_records, ["batch", "store"]),
    "load": CommandSpec(
        incremental.load_live_catalog, ["raw", "store"], [CleaningRules]
    ),
    "upsert": CommandSpec(
        incremental.upsert_latest_ratings, ["batch", "store"], [CleaningRules]
    ),
    "start-report": CommandSpec(
        incremental.start_catalog_report, ["raw", "store"], [CleaningRules]
    ),
    "refresh": CommandSpec(
        incremental.refresh_catalog_report,
        ["pages", "store"],
        [CleaningRules, Selectors],
    ),
    "history": CommandSpec(incremental.store_rating_history, ["feed", "output"]),
    "summarize": CommandSpec(
        summaries.summarize_delivery, ["records", "store", "name"]
    ),
    "distinct": CommandSpec(summaries.estimate_distinct, ["store"]),
    "key-filter": CommandSpec(summaries.store_key_filter, ["records", "output"]),
    "screen": CommandSpec(summaries.screen_batch, ["batch", "key_filter"]),
    "predict-rating": CommandSpec(
        learning.predict_rating, ["catalog", "output"], ["tolerance"]
    ),
    "predict-category": CommandSpec(learning.predict_category, ["catalog", "output"]),
    "segment": CommandSpec(learning.segment_books, ["catalog", "output"]),
    "stream-collect": CommandSpec(
        CollectPages, ["inbox", "store"], [*_STREAMING_OPTIONS, Selectors]
    ),
    "stream-csv": CommandSpec(IngestCsvFiles, ["inbox", "store"], _STREAMING_OPTIONS),
    "stream-clean": CommandSpec(
        CleanBooks, ["inbox", "store"], [*_STREAMING_OPTIONS, CleaningRules]
    ),
    "stream-categories": CommandSpec(
        CategoryStats, ["inbox", "store"], _STREAMING_OPTIONS
    ),
    "stream-top": CommandSpec(TopPopular, ["inbox", "store"], _STREAMING_OPTIONS),
    "stream-health": CommandSpec(
        HourlyFetchHealth, ["inbox", "store"], _STREAMING_OPTIONS
    ),
    "stream-ends": CommandSpec(
        ListingEnds, ["inbox", "store"], [*_STREAMING_OPTIONS, Selectors]
    ),
    "stream-new-books": CommandSpec(
        DailyNewBooks, ["inbox", "store", "collection"], _STREAMING_OPTIONS
    ),
    "sql": CommandSpec(run_sql, ["catalog", "statement"]),
    "query": CommandSpec(run_query, ["query", "data_dir"]),
}

_OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "stage": (
        "--stage",
        {"choices": full_report.STAGES, "help": "run only this stage"},
    ),
    "single_file": (
        "--single-file",
        {"action": "store_true", "help": "write one CSV file"},
    ),
    "multi_line": (
        "--splittable",
        {
            "action": "store_false",
            "help": "no cell holds a line break, so files may be split",
        },
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "default: all that are new"},
    ),
    "bytes_per_batch": (
        "--bytes-per-batch",
        {"type": int, "help": "instead of a file count"},
    ),
    "tolerance": (
        "--tolerance",
        {
            "type": float,
            "default": TOLERANCE,
            "help": "of the fit, in standard deviations",
        },
    ),
    "interval": ("--interval", {"help": "keep watching this often, e.g. '1 minute'"}),
}
_SETTINGS_PARAMETERS = {
    CleaningRules: "rules",
    CrawlRules: "stop_rules",
    Selectors: "selectors",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, log its report and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfstat").setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    run_command(spark, args)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given session."""
    command = COMMANDS[args.command]
    job_kwargs = command.values(args)
    with scratch_scope(spark):
        if "inbox" in job_kwargs:
            source_kwargs = {
                name: job_kwargs.pop(name) for name in STREAM_SOURCE_PARAMS
            }
            result_df = command.job(spark, **job_kwargs).run(**source_kwargs)
        else:
            result_df = command.job(spark, **job_kwargs).table
        if args.save:
            result_df = replace_table(result_df, args.save)
        if args.show:
            result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--save", metavar="PATH", help="store the whole result as Parquet"
    )
    common_parser.add_argument(
        "--log-level", default="ERROR", help="of Spark's own log"
    )

    parser = argparse.ArgumentParser(prog="shelfstat", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.job.__doc__.replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=help_text.partition("\n")[0],
            description=help_text,
        )
        subparser.add_argument(
            "--show", type=int, default=command.show, help="rows to print"
        )
        for argument in command.arguments:
            choices = list(all_queries()) if argument == "query" else None
            hint = choices and f"one of: {', '.join(choices)}"
            subparser.add_argument(
                argument, metavar=argument.upper(), choices=choices, help=hint
            )
        for option in command.options:
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: str | type) -> None:
    if isinstance(option, str):
        flag, option_kwargs = _OPTIONS[option]
        parser.add_argument(flag, dest=option, **option_kwargs)
        return
    group = parser.add_argument_group(option.__name__, option.__doc__)
    for field in fields(option):
        type_kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag, default=field.default, help="default: %(default)s", **type_kwargs
        )
