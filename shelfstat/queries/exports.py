"""Queries over CSV exports. Archived exports are first extracted to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, split_part

from shelfstat.operators import audits, reports
from shelfstat.plans import analysis, cleaning, collection
from shelfstat.queries import charts as chart_sql
from shelfstat.queries import reports as report_sql
from shelfstat.queries import sql_parts as sql
from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS, TEXT_COLUMNS
from shelfstat.sources import csv_files
from shelfstat.sources.archive import unpack_exports_to_scratch
from shelfstat.sources.scratch import new_scratch_dir
from shelfstat.sources.tables import load_table, table_path

_RECORD = ("file_id", "record_no")


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exports as numbered string records, quarantining those with extra fields."""
    result = csv_files.read_raw_csv(
        spark, unpack_exports_to_scratch(spark, data_dir, "raw_csv_files")
    )
    result.quarantine(new_scratch_dir(spark, "set-aside"))
    return result.records.select(*_RECORD, *RAW_FIELDS)


READ_RAW_CSV_SQL = f"SELECT * EXCLUDE (seq) FROM {sql.RAW_CSV}"


def read_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean exports as numbered, typed records, quarantining those with extra fields."""
    result = csv_files.read_books_csv(
        spark, unpack_exports_to_scratch(spark, data_dir, "books_csv_files")
    )
    result.quarantine(new_scratch_dir(spark, "set-aside"))
    return result.records.select(*_RECORD, *CLEAN_COLUMNS)


READ_BOOKS_CSV_SQL = f"SELECT * EXCLUDE (seq) FROM {sql.BOOKS_CSV}"


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each clean export's column types and flag drift from the declared schema."""
    exports_dir = unpack_exports_to_scratch(spark, data_dir, "books_csv_files")
    cells_df = csv_files.read_cells(spark, exports_dir, CLEAN_COLUMNS).records
    return audits.infer_csv_types(cells_df).drop("source_file")


INFER_CSV_TYPES_SQL = rf"""
    SELECT file_id, column_name, count(cell) AS filled,
           CASE WHEN filled = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
                WHEN count({sql.to_double("cell")}) = filled THEN 'double' ELSE 'string' END
           AS inferred_type,
           CASE WHEN column_name IN ('pub_year', 'rating_people')
                THEN inferred_type IN ('double', 'string')
                ELSE column_name IN ('price', 'rating') AND inferred_type = 'string' END AS drift
    FROM (SELECT file_id, unnest({list(CLEAN_COLUMNS)}) AS column_name,
                 unnest([{sql.CLEAN_COLUMNS_SQL}]) AS cell
          FROM {sql.BOOKS_CSV_CELLS})
    GROUP BY file_id, column_name"""


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw records as interchange CSV and read them back."""
    raw_path = table_path(data_dir, "raw_books")
    return collection.export_raw_csv(
        spark, raw_path, new_scratch_dir(spark, "raw-csv")
    ).table


EXPORT_RAW_CSV_SQL = (
    r"""SELECT nullif(COLUMNS(* EXCLUDE (seq)), '') AS "\0" FROM raw_books"""
)


def write_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog to CSV in row order and read it back with ``seq`` renumbered."""
    output_dir = new_scratch_dir(spark, "clean-csv")
    csv_files.write_table_csv(
        load_table(spark, data_dir, "books"), output_dir, CLEAN_COLUMNS, ["seq"]
    )
    return csv_files.read_books_csv(spark, output_dir).records.select(
        "seq", *CLEAN_COLUMNS
    )


WRITE_TABLE_CSV_SQL = f"""
    SELECT * REPLACE (row_number() OVER (ORDER BY seq) AS seq,
                      {", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)})
    FROM books"""


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five catalog reports to CSV, read them back and return their row counts."""
    output_dir = new_scratch_dir(spark, "exports")
    analysis.export_reports(
        reports.standard_analyses(load_table(spark, data_dir, "books")), output_dir
    )
    lines_df = spark.read.csv(
        f"{output_dir}/*", "cell string", multiLine=True, lineSep="\n", escape='"'
    )
    folder = split_part("_metadata.file_path", lit("/"), lit(-2))
    return lines_df.groupBy(folder.alias("folder")).agg(
        (count("*") - 1).alias("row_count")
    )


EXPORT_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{folder}' AS folder, count(*) AS row_count
    FROM ({getattr(report_sql, f"{name.upper()}_SQL")})"""
    for name, folder in analysis.EXPORT_FOLDERS.items()
)


def clean_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw exports, write the clean books to CSV and return them."""
    exports_dir = unpack_exports_to_scratch(spark, data_dir, "raw_csv_files")
    return cleaning.clean_raw_csv(
        spark, exports_dir, new_scratch_dir(spark, "cleaned")
    ).table.drop("seq")


CLEAN_RAW_CSV_SQL = (
    f"SELECT file_id, record_no, {sql.CLEAN_COLUMNS_SQL} FROM {sql.clean(sql.RAW_CSV)}"
)


def publish_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean exports and count the stored and rejected books per category."""
    exports_dir = unpack_exports_to_scratch(spark, data_dir, "books_csv_files")
    return cleaning.publish_clean_catalog(
        spark, exports_dir, new_scratch_dir(spark, "published")
    ).table


PUBLISH_CLEAN_CATALOG_SQL = f"""
    SELECT tag, count(*) FILTER ({sql.IS_VALID}) AS stored_books,
           count(*) - stored_books AS refused_books,
           coalesce(sum(rating_people) FILTER ({sql.IS_VALID}), 0)::BIGINT AS votes
    FROM (SELECT * REPLACE ({sql.strip("title")} AS title) FROM {sql.BOOKS_CSV}) GROUP BY tag"""


def analyze_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven analyses on the clean exports and also write five of them to CSV."""
    exports_dir = unpack_exports_to_scratch(spark, data_dir, "books_csv_files")
    return analysis.analyze_books_csv(
        spark, exports_dir, new_scratch_dir(spark, "analyses")
    ).table


ANALYZE_BOOKS_CSV_SQL = f"""
    WITH books AS {sql.BOOKS_CSV}
    SELECT report, place::INTEGER AS place, label, author, amount, rating, max_rating, min_rating
    FROM (
        SELECT 'category_counts' AS report, tag AS label, book_count AS amount,
               row_number() OVER (ORDER BY book_count DESC, tag NULLS FIRST) AS place
        FROM ({report_sql.CATEGORY_COUNTS_SQL})
        UNION ALL BY NAME
        SELECT 'category_rating_stats' AS report, tag AS label, avg_rating AS rating, *,
               row_number() OVER (ORDER BY avg_rating DESC, tag NULLS FIRST) AS place
        FROM ({report_sql.CATEGORY_RATING_STATS_SQL})
        UNION ALL BY NAME
        SELECT 'rating_band_counts' AS report, rating_range AS label, cnt AS amount,
               row_number() OVER (ORDER BY rating_range DESC) AS place
        FROM ({report_sql.RATING_BAND_COUNTS_SQL})
        UNION ALL BY NAME
        SELECT 'top_popular' AS report, title AS label, rating_people AS amount, *
        FROM ({report_sql.TOP_POPULAR_SQL})
        UNION ALL BY NAME
        SELECT 'top_rated' AS report, title AS label, rating_people AS amount, *
        FROM ({report_sql.TOP_RATED_SQL})
        UNION ALL BY NAME
        SELECT 'year_stats' AS report, pub_year::VARCHAR AS label, cnt AS amount,
               avg_rating AS rating, row_number() OVER (ORDER BY pub_year) AS place
        FROM ({report_sql.YEAR_STATS_SQL})
        UNION ALL BY NAME
        SELECT 'top_authors' AS report, author AS label, cnt AS amount, place
        FROM ({report_sql.TOP_AUTHORS_SQL}))"""


def build_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on the clean exports and return the stored data for all six charts."""
    exports_dir = unpack_exports_to_scratch(spark, data_dir, "books_csv_files")
    return analysis.build_chart_tables(
        spark, exports_dir, new_scratch_dir(spark, "charts")
    ).table


BUILD_CHART_TABLES_SQL = f"""
    WITH books AS {sql.BOOKS_CSV}
    SELECT chart, place::INTEGER AS place, label, amount, avg_rating, pct, lo, hi
    FROM (
        SELECT 'category_counts' AS chart, tag AS label, book_count AS amount,
               row_number() OVER (ORDER BY book_count DESC, tag) AS place
        FROM ({report_sql.CATEGORY_COUNTS_SQL}) WHERE tag NOTNULL
        UNION ALL BY NAME
        SELECT 'category_mean_rating' AS chart, tag AS label, avg_rating,
               row_number() OVER (ORDER BY avg_rating DESC, tag) AS place
        FROM ({chart_sql.CATEGORY_MEAN_RATING_SQL})
        UNION ALL BY NAME
        SELECT 'rating_histogram' AS chart, bin_no + 1 AS place, cnt AS amount, *
        FROM ({chart_sql.RATING_HISTOGRAM_SQL})
        UNION ALL BY NAME
        SELECT 'rating_band_share' AS chart, band_no AS place, rating_range AS label,
               cnt AS amount, pct
        FROM ({chart_sql.RATING_BAND_SHARE_SQL})
        UNION ALL BY NAME
        SELECT 'year_trend' AS chart, pub_year::VARCHAR AS label, cnt AS amount, avg_rating,
               row_number() OVER (ORDER BY pub_year) AS place
        FROM ({chart_sql.YEAR_TREND_SQL})
        UNION ALL BY NAME
        SELECT 'top_popular_titles' AS chart, place, title AS label, rating_people AS amount
        FROM ({chart_sql.TOP_POPULAR_TITLES_SQL}))"""
