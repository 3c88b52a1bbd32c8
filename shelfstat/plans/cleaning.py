"""Jobs that clean raw records, quarantine rejected records and publish the catalog."""

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, try_sum, zeroifnull

from shelfstat import schemas
from shelfstat.operators import cleaning, profiling, works
from shelfstat.operators.cleaning import DEFAULT_RULES, CleaningRules
from shelfstat.plans.result import (
    JobResult,
    finish_job,
    collect_report_rows,
    write_and_finish_job,
)
from shelfstat.scaling.concurrency import run_concurrently
from shelfstat.sources.csv_files import read_books_csv, read_raw_csv, write_table_csv
from shelfstat.sources.scratch import checkpoint, stage_as_parquet
from shelfstat.sources.tables import read_table, replace_table


def clean_raw_csv(
    spark: SparkSession,
    exports: str,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
    single_file: bool = False,
    multi_line: bool = True,
) -> JobResult:
    """Clean raw CSV exports into ``clean_csv``; quarantine oversized records in ``raw_set_aside``.

    Reports the row count after each stage, the first ten books and statistics for every column.
    """
    raw = read_raw_csv(spark, exports, multi_line=multi_line)
    observation = Observation()
    passthrough_columns = ["seq", "file_id", "record_no"]
    books = stage_as_parquet(
        cleaning.clean_books(raw.records, rules, passthrough_columns, observation)
    ).frame
    clean_csv_path = f"{output}/clean_csv"
    report = run_concurrently(
        spark,
        {
            "clean_rows": lambda: write_table_csv(
                books,
                clean_csv_path,
                schemas.CLEAN_COLUMNS,
                ["seq"],
                single_file=single_file,
            ),
            "set_aside": lambda: raw.quarantine(f"{output}/raw_set_aside"),
            "stages": lambda: cleaning.observed_stages(raw.record_count, observation),
            "first_rows": lambda: collect_report_rows(profiling.preview(books)),
            "numeric_columns": lambda: collect_report_rows(
                profiling.profile_numeric(books)
            ),
            "text_columns": lambda: collect_report_rows(profiling.profile_text(books)),
        },
    )
    return finish_job("clean-csv", books, **report)


def clean_table(
    spark: SparkSession, raw: str, output: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Clean a table of raw records and write the typed ``catalog`` table."""
    books = cleaning.clean_books(read_table(spark, raw, schemas.RAW_BOOKS), rules)
    return write_and_finish_job("clean", books, f"{output}/catalog")


def build_work_catalog(
    spark: SparkSession, raw: str, output: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Write the ``works`` table from raw records, merging editions and aggregating their votes."""
    catalog = works.work_catalog(read_table(spark, raw, schemas.RAW_BOOKS), rules)
    return write_and_finish_job("works", catalog, f"{output}/works")


def quarantine_rejects(
    spark: SparkSession, raw: str, output: str, rules: CleaningRules = DEFAULT_RULES
) -> JobResult:
    """Write every raw record dropped by cleaning to ``rejected``, with its rejection reason."""
    rejects = cleaning.rejected_records(
        read_table(spark, raw, schemas.RAW_BOOKS), rules
    )
    return write_and_finish_job("rejects", rejects, f"{output}/rejected")


def publish_clean_catalog(
    spark: SparkSession,
    exports: str,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
    multi_line: bool = True,
) -> JobResult:
    """Load clean CSV exports into the typed ``catalog`` table, and reconcile row counts.

    Records that fail validation go to ``refused``, oversized ones to ``set_aside``. Every output is
    overwritten, so an interrupted load is safe to rerun. Returns per-tag counts read back from the
    output; the job fails if they do not add up to the input count. A vote total that overflows a
    bigint is null.
    """
    csv_input = read_books_csv(spark, exports, multi_line)
    validated = csv_input.records.withColumn(
        "reason", cleaning.typed_failure_reason(rules)
    )
    valid_books = cleaning.project_books(validated.filter(isnull("reason")))
    write_results = run_concurrently(
        spark,
        {
            "catalog": lambda: replace_table(valid_books, f"{output}/catalog"),
            "refused": lambda: replace_table(
                validated.dropna(subset="reason"), f"{output}/refused"
            ),
            "set_aside": lambda: csv_input.quarantine(f"{output}/set_aside"),
        },
    )
    published = write_results["catalog"].select("tag", "rating_people")
    combined = published.unionByName(
        write_results["refused"].select("tag", "reason"), allowMissingColumns=True
    )
    per_tag = checkpoint(
        combined.groupBy("tag").agg(
            count_if(isnull("reason")).alias("stored_books"),
            count("reason").alias("refused_books"),
            try_sum(zeroifnull("rating_people")).alias("votes"),
        ),
        stored=zeroifnull(F.sum("stored_books")),
        refused=zeroifnull(F.sum("refused_books")),
    )
    if sum(per_tag.metrics.values()) != csv_input.record_count:
        raise RuntimeError(
            f"Read {csv_input.record_count} records, but found {per_tag.metrics}."
        )
    return finish_job(
        "publish",
        per_tag.frame,
        **per_tag.metrics,
        set_aside=write_results["set_aside"],
    )
