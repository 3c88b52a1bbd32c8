"""Registry of built-in queries, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstat.queries import (
    audits,
    charts,
    cleaning,
    collection,
    distortions,
    estimates,
    exports,
    fields,
    rankings,
    recrawls,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    exports,
    fields,
    cleaning,
    audits,
    distortions,
    reports,
    charts,
    rankings,
    recrawls,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
