"""CSV record grammar shared by all readers.

A quote is only special at the start of a cell; a stray quote elsewhere is a literal character. If
a file ends inside a quoted cell, each line from that record onward is treated as a separate record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    when,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
BLOCK_KEYS = ["source_file", "block_start"]

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
# No real cell is a bare newline, so matching this appended cell proves all quotes were closed.
_SENTINEL_CELL = "\n"


def with_block_keys(text_df: DataFrame) -> DataFrame:
    """Select ``source_file, block_start, text`` from the output of Spark's text reader."""
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("text"),
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends inside a quoted cell."""
    return text.contains('"') & ~text.rlike(rf"\A{_RECORD_PATTERN}\z")


def split_records(files: DataFrame) -> DataFrame:
    """Split whole-file ``text`` values into one row per record, preserving order."""
    text = col("text")
    padded = concat(substr(text, text.startswith(BOM).cast("int") + 1), lit("\n "))
    # Any unparseable remainder becomes one final match, which ends in the appended space.
    matches = regexp_extract_all(padded, lit(rf"(?s)\G({_RECORD_PATTERN}\n|.+)"))
    stripped = left(text, length(text) - 1)
    records = when(text.endswith("\n"), array(stripped)).otherwise(
        split(stripped, "\n")
    )
    return files.withColumn("text", explode(matches)).withColumn(
        "text", explode(records)
    )


def split_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-blank records into ``columns``.

    For malformed records (too many cells or an unclosed quote), ``unfit_text`` holds the raw text
    without its line ending.
    """
    text = col("text")
    without_line_end = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    padded = concat(text, lit(f",{_SENTINEL_CELL}"))
    matches = regexp_extract_all(
        concat(lit(","), padded), lit(rf"\G,({_SENTINEL_CELL}|{_CELL_PATTERN})")
    )
    tokenized = (
        records.filter(~text.rlike(r"\A[ \t]*+\r?\z"))
        .withColumn("text", without_line_end)
        .withColumn(
            "cells", when(text.contains('"'), matches).otherwise(split(padded, ","))
        )
    )

    def parse_cell(index: int) -> Column:
        cell = get("cells", index)
        unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        content = when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(
            cell
        )
        return when(~cell.isin("", '""', _SENTINEL_CELL), content)

    is_valid = (size("cells") <= len(columns) + 1) & array_contains(
        "cells", _SENTINEL_CELL
    )
    return tokenized.select(
        *BLOCK_KEYS,
        *(parse_cell(index).alias(name) for index, name in enumerate(columns)),
        when(~is_valid, text).alias("unfit_text"),
    )
