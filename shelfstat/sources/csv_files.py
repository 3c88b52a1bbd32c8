"""Interchange CSV: UTF-8 with an optional BOM, a header, doubled quotes, LF or CRLF line endings.

Cells map to columns by position and are not trimmed. Book deduplication depends on record order,
so the readers number the records: ``record_no`` counts from 1 within a file, and ``seq`` across
files. Files are ordered by ``file_id``, then by path. The id comes from a ``file_id=<id>``
partition directory if there is one, otherwise from the first number in the file name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_substr,
    row_number,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from shelfstat import settings
from shelfstat.functions.numbers import coerce_integer, coerce_number
from shelfstat.scaling.joins import join_lookup
from shelfstat.scaling.ordering import running_totals, sum_preceding
from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS
from shelfstat.sources.csv_records import (
    BOM,
    split_cells,
    split_records,
    with_block_keys,
)
from shelfstat.sources.large_csv import reassemble_records
from shelfstat.sources.scratch import Measured, checkpoint, stage_as_parquet
from shelfstat.sources.tables import observe_row_count, replace_table

# Strings treated as null in raw exports.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SINGLE_FILE_OPTIONS = {"partitionOverwriteMode": "static", "maxRecordsPerFile": 0}
_FILE_BLOCK_KEYS = ("file_id", "source_file", "block_start")
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_ASSUMED_COMPRESSION_RATIO = 16


@dataclass(frozen=True)
class CsvReadResult:
    """Numbered ``records``, plus malformed ones (extra cells, unclosed quote) in ``set_aside``."""

    records: DataFrame
    set_aside: DataFrame
    record_count: int

    def quarantine(self, path: str) -> int:
        """Overwrite ``path`` with the malformed records and their source paths; return the count."""
        observed, observation = observe_row_count(self.set_aside)
        replace_table(observed, path)
        return observation.get["rows"]


def read_raw_csv(
    spark: SparkSession,
    path: str | list[str],
    null_markers: Sequence[str] = NULL_MARKERS,
    multi_line: bool = True,
) -> CsvReadResult:
    """Read raw exports as nine string columns. Empty cells and ``null_markers`` become null."""
    markers = lit(list(null_markers)).cast("array<string>")
    cells = {name: col(name) for name in RAW_FIELDS}
    conversions = {
        name: when(~array_contains(markers, cell), cell) for name, cell in cells.items()
    }
    return read_cells(spark, path, RAW_FIELDS, multi_line, conversions)


def read_books_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> CsvReadResult:
    """Read clean exports as typed books. '2012.0' parses as a year; invalid numbers become null."""
    conversions = {
        "pub_year": coerce_integer("pub_year", "int"),
        "price": coerce_number("price"),
        "rating": coerce_number("rating"),
        "rating_people": coerce_integer("rating_people"),
    }
    return read_cells(spark, path, CLEAN_COLUMNS, multi_line, conversions)


def read_cells(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    multi_line: bool = True,
    conversions: Mapping[str, Column] | None = None,
) -> CsvReadResult:
    """Read CSV files as numbered records of string columns, applying any ``conversions``.

    Short records are padded with nulls. Supporting multiline cells makes large files expensive to
    split; pass ``multi_line=False`` if there are none. File size never affects the parsed records.
    """
    return _number_records(
        _stage_cells(spark, path, columns, multi_line, conversions), columns
    )


def read_unnumbered(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Like :func:`read_cells`, but return only the valid records' ``columns`` and the row count."""
    staged = _stage_cells(spark, path, columns)
    blocks = checkpoint(_summarize_blocks(staged), records=zeroifnull(F.sum("kept")))
    records = _drop_headers(staged, blocks).filter(isnull("unfit_text"))
    return records.select(*columns), blocks.metrics["records"]


def write_table_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[Column | str] = (),
    bom: bool = True,
    single_file: bool = False,
) -> int:
    """Overwrite the directory ``path`` with ``columns`` as CSV and return the row count.

    Every file has a header, preceded by default by a BOM so that spreadsheets detect UTF-8. With
    ``order_by``, rows are sorted across files in file name order. ``single_file`` writes everything
    from one task, so use it only for reports and spreadsheet-sized tables.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    header = [BOM + columns[0] if bom else columns[0], *columns[1:]]
    observed, observation = observe_row_count(df.select(*columns).toDF(*header))
    observed.write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite", header=True, lineSep="\n"
    )
    return observation.get["rows"]


def write_csv_per_file(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    file_id_col: str,
    order_by: Sequence[str],
) -> int:
    """Like :func:`write_table_csv`, but write one file per id, partitioned as ``file_id=<id>``."""
    ordered = df.repartition(file_id_col).sortWithinPartitions(file_id_col, *order_by)
    observed, observation = observe_row_count(
        ordered.select(file_id_col, *columns).toDF(
            "file_id", BOM + columns[0], *columns[1:]
        )
    )
    writer = observed.write.partitionBy("file_id").options(
        **_WRITE_OPTIONS, **_SINGLE_FILE_OPTIONS
    )
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")
    return observation.get["rows"]


def _stage_cells(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    multi_line: bool = True,
    conversions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Stage all parsed records as Parquet, with ids that are consecutive within each file block."""
    id_cols = {
        "line_id": monotonically_increasing_id(),
        "record_id": when(isnull("unfit_text"), monotonically_increasing_id()),
    }
    with settings.defaults(spark, settings.local_config_overrides(spark)):
        cells = split_cells(_scan_records(spark, path, multi_line), columns)
        return stage_as_parquet(
            cells.withColumns(id_cols | dict(conversions or {}))
        ).frame


def _scan_records(
    spark: SparkSession, path: str | list[str], multi_line: bool
) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n")
    if not multi_line:
        return with_block_keys(lines)
    compression_ratio = when(
        col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN),
        _ASSUMED_COMPRESSION_RATIO,
    )
    estimated_size = col("_metadata.file_size") * compression_ratio.otherwise(1)
    is_large = estimated_size > settings.whole_file_bytes(spark)
    records = split_records(
        with_block_keys(spark.read.text(path, wholetext=True).filter(~is_large))
    )
    large_file_lines = with_block_keys(lines.filter(is_large))
    return (
        records.unionByName(reassemble_records(large_file_lines))
        if large_file_lines.rdd.getNumPartitions()
        else records
    )


def _drop_headers(staged: DataFrame, blocks: Measured) -> DataFrame:
    is_header = col("line_id").eqNullSafe(col("header_id"))
    return join_lookup(staged, blocks, ["source_file", "block_start"]).filter(
        ~is_header
    )


def _number_records(staged: DataFrame, columns: Sequence[str]) -> CsvReadResult:
    """Drop each file's header, separate out malformed records and number the valid ones.

    Sequence numbers are computed by adding per-block offsets to the record ids, which avoids
    shuffling the records.
    """
    offsets = checkpoint(
        _with_block_offsets(_summarize_blocks(staged)),
        records=zeroifnull(F.sum("kept")),
    )
    data_rows = _drop_headers(staged, offsets)
    is_valid = isnull("unfit_text")
    records = data_rows.filter(is_valid).select(
        (col("record_id") + col("to_seq")).alias("seq"),
        "source_file",
        "file_id",
        (col("record_id") + col("to_record_no")).alias("record_no"),
        *columns,
    )
    malformed = data_rows.filter(~is_valid).select(
        "source_file", "file_id", col("unfit_text").alias("record_text")
    )
    return CsvReadResult(records, malformed, offsets.metrics["records"])


def _file_id() -> Column:
    file_name = url_decode(substring_index("source_file", "/", -1))
    id_from_dir = regexp_substr("source_file", lit("(?<=/file_id=)-?[0-9]+"))
    id_from_name = regexp_substr(file_name, lit(r"(\A-)?[0-9]+"))
    return coalesce(id_from_dir, id_from_name).try_cast("bigint")


def _summarize_blocks(staged: DataFrame) -> DataFrame:
    """Return each file block's header line id (if any), last record id and valid record count."""
    file_window = Window.partitionBy("source_file").orderBy("block_start")
    has_header = row_number().over(file_window) == 1
    return (
        staged.groupBy("source_file", "block_start")
        .agg(
            F.min("line_id").alias("first_line"),
            min_by(isnotnull("record_id"), "line_id").alias("first_line_fits"),
            F.max("record_id").alias("last_id"),
            count("record_id").alias("fitting"),
        )
        .select(
            _file_id().alias("file_id"),
            "source_file",
            "block_start",
            "last_id",
            when(has_header, col("first_line")).alias("header_id"),
            (col("fitting") - (has_header & col("first_line_fits")).cast("int")).alias(
                "kept"
            ),
        )
        .withColumn("kept_before_in_file", sum_preceding("kept", file_window))
    )


def _with_block_offsets(blocks: DataFrame) -> DataFrame:
    """Add the per-block offsets that convert record ids to ``record_no`` and ``seq``."""
    local_offset = col("kept") - col("last_id")
    return running_totals(blocks, [], _FILE_BLOCK_KEYS, ["kept"]).frame.select(
        *_FILE_BLOCK_KEYS,
        "header_id",
        "kept",
        (local_offset + col("kept_before_in_file")).alias("to_record_no"),
        (local_offset + col("kept_before")).alias("to_seq"),
    )
