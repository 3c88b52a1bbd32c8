"""Result type and reporting helpers for batch jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from shelfstat.sources.tables import observe_row_count, replace_table

logger = logging.getLogger("shelfstat")


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``table`` and a ``report`` of named counts and short lists of rows."""

    table: DataFrame
    report: Mapping[str, Any] = field(default_factory=dict)


def finish_job(job_name: str, df: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the job's output table."""
    for name, value in report.items():
        lines = (
            "".join(f"\n  {row}" for row in value)
            if isinstance(value, list)
            else f" {value}"
        )
        logger.info("%s: %s:%s", job_name, name, lines)
    return JobResult(df, report)


def write_and_finish_job(job_name: str, df: DataFrame, output: str) -> JobResult:
    """Overwrite the table at ``output`` with ``df`` and report the row count as ``rows``."""
    observed_df, observation = observe_row_count(df)
    stored_df = replace_table(observed_df, output)
    return finish_job(job_name, stored_df, rows=observation.get["rows"])


def collect_report_rows(report: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size report, such as a funnel or a preview, to the driver as dicts."""
    return [row.asDict(recursive=True) for row in report.collect()]
