"""Jobs that produce the analyses and chart tables for a clean catalog."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfstat import schemas, settings
from shelfstat.operators.charts import chart_tables
from shelfstat.operators.cleaning import project_books
from shelfstat.operators.reports import rating_tally, report_lines, standard_analyses
from shelfstat.plans.result import JobResult, finish_job, logger
from shelfstat.scaling.concurrency import run_concurrently
from shelfstat.sources.csv_files import read_books_csv, write_table_csv
from shelfstat.sources.scratch import checkpoint
from shelfstat.sources.tables import read_table, overwrite_tables

ANALYSES = (
    *("category_counts", "category_rating_stats", "rating_band_counts"),
    *("top_popular", "top_rated", "year_stats", "top_authors"),
)
CHARTS = (
    *("category_counts", "category_mean_rating", "rating_histogram"),
    *("rating_band_share", "year_trend", "top_popular_titles"),
)

# Output directory for each analysis that is exported as CSV.
EXPORT_FOLDERS = {
    "category_counts": "cat_count",
    "category_rating_stats": "cat_rating",
    "rating_band_counts": "rating_dist",
    "year_stats": "year_stat",
    "top_popular": "top_popular",
}

# Overview column specs: (data type, source columns in priority order).
_LABEL = ("string", ["tag", "rating_range", "title", "pub_year", "author"])
_AMOUNT = ("bigint", ["book_count", "cnt", "rating_people"])
_ANALYSIS_OVERVIEW = {
    "label": _LABEL,
    "author": ("string", ["author"]),
    "amount": _AMOUNT,
    "rating": ("double", ["avg_rating", "rating"]),
    "max_rating": ("double", ["max_rating"]),
    "min_rating": ("double", ["min_rating"]),
}
_CHART_OVERVIEW = {
    "label": _LABEL,
    "amount": _AMOUNT,
    **{name: ("double", [name]) for name in ("avg_rating", "pct", "lo", "hi")},
}


def analyze_books_csv(
    spark: SparkSession, exports: str, output: str, multi_line: bool = True
) -> JobResult:
    """Run the seven analyses on clean CSV exports, and export five of them as CSV directories.

    Logs every analysis in full and registers the books as the temp view ``books``. Returns a
    combined overview of the analyses.
    """
    csv_input = read_books_csv(spark, exports, multi_line)
    books = project_books(csv_input.records)
    books.createOrReplaceTempView("books")
    analyses = write_analyses(books, output)
    log_analyses(books, analyses)
    schema = books.schema.simpleString()
    return finish_job(
        "analyze",
        combine_analyses(analyses),
        schema=schema,
        rows=csv_input.record_count,
    )


def build_chart_tables(
    spark: SparkSession, exports: str, output: str, multi_line: bool = True
) -> JobResult:
    """Write the six chart tables for clean CSV exports, and return a combined overview."""
    csv_input = read_books_csv(spark, exports, multi_line)
    books = project_books(csv_input.records)
    tables = overwrite_tables(
        chart_tables(books, materialize_rating_counts(books)), output
    )
    return finish_job(
        "charts", _stack(tables, "chart", _CHART_OVERVIEW), rows=csv_input.record_count
    )


def print_analysis_report(spark: SparkSession, catalog: str) -> JobResult:
    """Print a stored catalog's schema and row count, followed by all seven analyses in full."""
    books = read_table(spark, catalog, schemas.BOOKS)
    lines = checkpoint(
        report_lines(standard_analyses(books, materialize_rating_counts(books)))
    ).frame
    _display_report(books, lines, print)
    return JobResult(lines)


def materialize_rating_counts(books: DataFrame) -> DataFrame:
    """Checkpoint the rating counts, coalescing a small result to avoid downstream shuffles."""
    rating_counts = checkpoint(rating_tally(books))
    is_small = rating_counts.rows <= settings.group_rows(books.sparkSession)
    return rating_counts.frame.coalesce(1) if is_small else rating_counts.frame


def write_analyses(
    books: DataFrame, output: str, rating_counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write the seven analyses under ``tables``, and the five CSV exports alongside it."""
    tables = standard_analyses(books, rating_counts or materialize_rating_counts(books))
    analyses = overwrite_tables(tables, f"{output}/tables")
    export_reports(analyses, output)
    return analyses


def log_analyses(books: DataFrame, analyses: Mapping[str, DataFrame]) -> None:
    """Write the full report to the job log, which the CLI prints."""
    if logger.isEnabledFor(logging.INFO):
        _display_report(books, report_lines(analyses), logger.info)


def export_reports(analyses: Mapping[str, DataFrame], output: str) -> dict[str, int]:
    """Write each exported analysis as one sorted CSV file; return the row count per directory."""

    def export_report(name: str) -> int:
        table = analyses[name]
        path = f"{output}/{EXPORT_FOLDERS[name]}"
        columns = [column for column in table.columns if column != "place"]
        return write_table_csv(
            table, path, columns, ["place"], bom=False, single_file=True
        )

    steps = {
        folder: partial(export_report, name) for name, folder in EXPORT_FOLDERS.items()
    }
    return run_concurrently(analyses["top_popular"].sparkSession, steps)


def combine_analyses(analyses: Mapping[str, DataFrame]) -> DataFrame:
    """Union all analyses into one table, with the analysis name in the ``report`` column."""
    overview = _stack(analyses, "report", _ANALYSIS_OVERVIEW)
    return overview.withColumn(
        "author", when(col("report") != "top_authors", col("author"))
    )


def _display_report(
    books: DataFrame, lines: DataFrame, show: Callable[[str], None]
) -> None:
    show(f"{books.schema.treeString()}{books.count()} books")
    for row in lines.toLocalIterator():
        show(
            row.line
            if row.line_no
            else f"\n== {row.section_no}. {row.report} ==\n{row.line}"
        )


def _stack(
    tables: Mapping[str, DataFrame],
    name_column: str,
    column_specs: Mapping[str, tuple[str, list[str]]],
) -> DataFrame:
    def align_schema(name: str, table: DataFrame) -> DataFrame:
        columns = [lit(name).alias(name_column), col("place")]
        for target, (data_type, sources) in column_specs.items():
            source = next((col(c) for c in sources if c in table.columns), lit(None))
            columns.append(source.cast(data_type).alias(target))
        return table.select(columns)

    return reduce(
        DataFrame.unionByName, (align_schema(*entry) for entry in tables.items())
    )
