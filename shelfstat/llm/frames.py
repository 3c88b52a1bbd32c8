"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfstat import settings
from shelfstat.functions.columns import quoted
from shelfstat.sources.scratch import Measured, checkpoint

# Composite key of id and text hash, which identifies documents even with null or duplicate ids.
DOCUMENT_KEY = ["id", "version"]

_MAX_ID = 2**63 - 1
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process text in small chunks, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(quoted(name))


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add ``working_cols``."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in working_cols.items())
    )


def unwrap_rows(df: DataFrame, output_cols: Mapping[str, Column | str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_cols``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in output_cols}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    new_cols = {
        name: col(c) if isinstance(c, str) else c for name, c in output_cols.items()
    }
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def wrap_with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Wrap documents and add the non-null :data:`DOCUMENT_KEY` columns. Null ids sort last."""
    doc_id = coalesce(named(id_col).cast("long"), lit(_MAX_ID))
    return wrap_rows(docs, id=doc_id, version=xxhash64(named(text_col)))


def checkpoint_and_cleanup(df: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``df`` and clean up its upstream shuffle files, which are no longer needed."""
    with settings.defaults(df.sparkSession, _CHECKPOINT_CONF):
        return checkpoint(df, **metrics)
