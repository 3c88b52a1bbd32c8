"""End-to-end pipeline from stored pages to reports, split into resumable stages."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64

from shelfstat.operators.charts import chart_tables
from shelfstat.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    cleaning_funnel,
    valid_books,
)
from shelfstat.operators.listings import (
    BOOK_SELECTORS,
    RECORD_ORDER,
    Selectors,
    pages_to_raw,
)
from shelfstat.operators.reports import category_summary
from shelfstat.plans import analysis
from shelfstat.plans.result import JobResult, finish_job, collect_report_rows
from shelfstat.sources import filesystem
from shelfstat.sources.tables import read_pages, replace_table, overwrite_tables

logger = logging.getLogger(__name__)

STAGES = ("collect", "clean", "analyze", "chart")
_UPSTREAM_STAGE = {
    "collect": None,
    "clean": "collect",
    "analyze": "clean",
    "chart": "clean",
}
_STAGE_OUTPUTS = {
    "collect": ["raw"],
    "clean": ["books", "funnel"],
    "analyze": [
        *(f"analyses/tables/{name}" for name in analysis.ANALYSES),
        *(f"analyses/{folder}" for folder in analysis.EXPORT_FOLDERS.values()),
    ],
    "chart": [f"charts/{name}" for name in analysis.CHARTS],
}


class CatalogReport:
    """Runs the stages of one report and writes their outputs under ``output``.

    Each completed stage writes a receipt file containing its input fingerprint and a unique run ID.
    A stage is due when an output is missing, or when its receipt is missing or does not match its
    inputs, as happens after an interrupted run, new pages, a rule change, or an upstream rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        pages: str,
        output: str,
        rules: CleaningRules = DEFAULT_RULES,
        selectors: Selectors = BOOK_SELECTORS,
    ):
        self.spark = spark
        self.pages = pages
        self.output = output
        self.rules = rules
        self.selectors = selectors
        self._tables: dict[str, DataFrame] = {}
        self._pages_stamp = _fingerprint_files(spark, pages)
        self._work = {
            "collect": self._collect,
            "clean": self._clean,
            "analyze": self._analyze,
            "chart": self._chart,
        }

    def is_due(self, stage: str) -> bool:
        """Return whether the outputs of this stage or any upstream stage are missing or stale."""
        upstream = _UPSTREAM_STAGE[stage]
        if upstream and self.is_due(upstream):
            return True
        if self._receipt(stage).rpartition("\n")[0] != self._inputs(stage):
            return True
        markers = (f"{self.output}/{name}/_SUCCESS" for name in _STAGE_OUTPUTS[stage])
        return not all(filesystem.exists(self.spark, marker) for marker in markers)

    def run(self, stage: str) -> None:
        """Run one stage, even if it is not due. Its upstream stage must be up to date."""
        upstream = _UPSTREAM_STAGE[stage]
        if upstream and self.is_due(upstream):
            raise RuntimeError(
                f"Stage '{stage}' needs stage '{upstream}' to be run first."
            )
        filesystem.write_text_file(self.spark, self._receipt_path(stage), "")
        self._work[stage]()
        receipt = f"{self._inputs(stage)}\n{uuid.uuid4().hex}"
        filesystem.write_text_file(self.spark, self._receipt_path(stage), receipt)
        logger.info("Finished stage '%s'.", stage)

    def table(self, name: str) -> DataFrame:
        """Return a stage's output table, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.output}/{name}")
        return self._tables[name]

    def tally(self) -> DataFrame:
        """Return the catalog's materialized rating counts, shared by all reports in a run."""
        if "tally" not in self._tables:
            self._tables["tally"] = analysis.materialize_rating_counts(
                self.table("books")
            )
        return self._tables["tally"]

    def _collect(self) -> None:
        records = pages_to_raw(read_pages(self.spark, self.pages), self.selectors)
        self._tables = {"raw": replace_table(records, f"{self.output}/raw")}

    def _clean(self) -> None:
        """Clean the raw records without shuffling them; the collect stage deduplicated them."""
        raw = (
            self.table("raw")
            .withColumn("seq", struct(*RECORD_ORDER))
            .drop(*RECORD_ORDER)
        )
        tables = {
            "books": valid_books(raw, self.rules),
            "funnel": cleaning_funnel(raw, self.rules, deduplicated=True),
        }
        self._tables = overwrite_tables(tables, self.output)

    def _analyze(self) -> None:
        output_dir = f"{self.output}/analyses"
        analyses = analysis.write_analyses(
            self.table("books"), output_dir, self.tally()
        )
        self._tables |= {
            f"analyses/tables/{name}": table for name, table in analyses.items()
        }

    def _chart(self) -> None:
        overwrite_tables(
            chart_tables(self.table("books"), self.tally()), f"{self.output}/charts"
        )

    def _inputs(self, stage: str) -> str:
        upstream = _UPSTREAM_STAGE[stage]
        if upstream:
            return f"{self._receipt(upstream)}\n{self.rules}"
        return f"{self._pages_stamp}\n{self.selectors}"

    def _receipt(self, stage: str) -> str:
        return filesystem.read_text_file(self.spark, self._receipt_path(stage))

    def _receipt_path(self, stage: str) -> str:
        return f"{self.output}/_receipts/{stage}"


def catalog_report(
    spark: SparkSession,
    pages: str,
    output: str,
    stage: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    selectors: Selectors = BOOK_SELECTORS,
) -> JobResult:
    """Build the raw records, catalog, analyses and chart tables from stored pages.

    Runs only ``stage`` if given; otherwise runs every stage that is due, which resumes an
    interrupted run. The seven analyses are logged in full. Returns the category report, or the raw
    records if only the collect stage was requested.
    """
    report = CatalogReport(spark, pages, output, rules, selectors)
    stages_run = []
    for name in [stage] if stage else filter(report.is_due, STAGES):
        report.run(name)
        stages_run.append(name)
    if stage == "collect":
        return finish_job("report", report.table("raw"), stages_run=stages_run)
    if stage in (None, "analyze"):
        analyses = {
            name: report.table(f"analyses/tables/{name}") for name in analysis.ANALYSES
        }
        analysis.log_analyses(report.table("books"), analyses)
    summary = category_summary(report.tally(), col("books"))
    return finish_job(
        "report",
        summary,
        stages_run=stages_run,
        stages=collect_report_rows(report.table("funnel")),
    )


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash metadata (not content) under ``path`` to detect added, removed or rewritten files."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, digest {}".format(*files.agg(count("*"), digest).first())
