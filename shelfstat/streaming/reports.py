"""Streaming jobs that update reports incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_max,
    array_min,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from shelfstat import schemas
from shelfstat.functions.books import book_key
from shelfstat.functions.times import utc_day
from shelfstat.operators import reports
from shelfstat.operators.sightings import latest_valid_sightings
from shelfstat.scaling.ordering import top_rows
from shelfstat.sources import filesystem
from shelfstat.sources.stored import KeyedTable, StoredTable
from shelfstat.streaming.job import StreamJob

# Sentinel first-seen day for books already in the collection; sorts before every real day.
_ALREADY_COLLECTED_DAY = -(2**31)


class CategoryStats(StreamJob):
    """Maintain book counts and rating statistics per category from a stream of cleaned books."""

    schema = schemas.BOOKS
    output_mode = "complete"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.report = StoredTable(spark, f"{store}/report")

    def transform(self, input_df: DataFrame) -> DataFrame:
        return reports.category_report(reports.category_totals(input_df))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.report.replace(batch_df, version)

    def result(self) -> DataFrame:
        return self.report.read()


class TopPopular(StreamJob):
    """Maintain the top ``n`` books by vote count, using each book's latest valid sighting.

    Vote counts can decrease, letting a lower-ranked book back in. To avoid re-ranking all books in
    every batch, a longer leaderboard of ``depth`` books is stored. No book outside it ranks above
    its last entry, so the leaderboard and batch rows that meet that cutoff still form an exact top
    list. The leaderboard is rebuilt from all books only when fewer than ``n`` candidates remain.
    """

    schema = schemas.SIGHTINGS

    def __init__(self, spark: SparkSession, store: str, n: int = 20, depth: int = 1000):
        super().__init__(spark, store)
        self.n = n
        self.depth = max(n, depth)
        self.books = KeyedTable(spark, f"{store}/books", ["book_key"])
        self.leaders = StoredTable(spark, f"{store}/leaders")

    def transform(self, input_df: DataFrame) -> DataFrame:
        return latest_valid_sightings(input_df, columns=reports.BOOK_LIST_COLUMNS)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.books.upsert(batch_df.drop("seq", "fetched_at"), version)
        candidates_df = self._contenders(version) if version else None
        if candidates_df is None or candidates_df.count() < self.n:
            candidates_df = self.books.read(version)
        self.leaders.replace(
            top_rows(candidates_df, [self._rank()], self.depth), version
        )

    def result(self) -> DataFrame:
        return self.leaders.read().filter(col("place") <= self.n)

    def _contenders(self, version: int) -> DataFrame:
        leaderboard_df = self.leaders.read(version - 1).drop("place")
        changed_df = self.books.changes(version)
        cutoff_rank = leaderboard_df.select(F.max(self._rank())).scalar()
        unchanged_df = leaderboard_df.join(changed_df, "book_key", "left_anti")
        return unchanged_df.unionByName(changed_df.filter(self._rank() <= cutoff_rank))

    @staticmethod
    def _rank() -> Column:
        return struct(-col("rating_people"), "book_key")


class DailyNewBooks(StreamJob):
    """Count a feed's sightings, distinct books, and books new to a stored collection per UTC day.

    The state holds the days each book was seen and tracks which sightings and (book, day) pairs
    have been counted. The collection is loaded into it once, as a second stream. Each batch derives
    deltas to the daily metrics from the state of its own books, so a late sighting can move a new
    book to an earlier first-seen day.
    """

    schema = schemas.SIGHTINGS
    _FACT = ("book_key", "is_sighting", "day", "seq")
    _FIGURES = ("sightings", "distinct_books", "new_books")

    def __init__(self, spark: SparkSession, store: str, collection: str):
        super().__init__(spark, store)
        self.collection = collection
        self.days = StoredTable(spark, f"{store}/days")

    def transform(self, input_df: DataFrame) -> DataFrame:
        """Return sightings and (book, day) pairs of sighted books, deduplicated across batches."""
        seen_df = input_df.filter(isnotnull("fetched_at")).select(
            book_key().alias("book_key"),
            unix_date(utc_day("fetched_at")).alias("seen"),
            "seq",
        )
        by_book = seen_df.union(self._collected(input_df.isStreaming)).groupBy(
            "book_key"
        )
        book_days_df = (
            by_book.agg(sort_array(collect_set("seen")).alias("days"))
            .filter(array_max("days") != _ALREADY_COLLECTED_DAY)
            .select("*", posexplode("days").alias("position", "day"))
            .selectExpr(
                "book_key",
                "day",
                "false AS is_sighting",
                "position = 0 AS is_first",
                "get(days, position + 1) AS next_day",
            )
        )
        sightings_df = seen_df.selectExpr(
            "book_key", "seen AS day", "true AS is_sighting", "seq"
        )
        facts_df = book_days_df.unionByName(sightings_df, allowMissingColumns=True)
        return facts_df.dropDuplicates(list(self._FACT))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        metrics_df = self._corrections(batch_df)
        if version:
            metrics_df = metrics_df.unionByName(self.days.read(version - 1))
        sum_exprs = [F.sum(name).alias(name) for name in self._FIGURES]
        self.days.replace(metrics_df.groupBy("fetch_day").agg(*sum_exprs), version)

    def result(self) -> DataFrame:
        return self.days.read()

    def _collected(self, is_streaming: bool) -> DataFrame:
        reader = self.spark.readStream if is_streaming else self.spark.read
        # A streaming source accepts a single file only if its path is a glob pattern.
        pattern = filesystem.escape_glob(self.collection.rstrip("/")) + "{}"
        records_df = reader.schema(schemas.RAW_BOOKS).parquet(pattern)
        return records_df.select(book_key(), lit(_ALREADY_COLLECTED_DAY), lit(None))

    def _corrections(self, batch_df: DataFrame) -> DataFrame:
        """Compute deltas to the daily metrics in a single pass over the batch's new facts."""
        is_sighting = col("is_sighting")
        day = col("day")
        # Group sightings by day, since only their count is needed, and new days by book.
        group_keys = [
            is_sighting,
            when(is_sighting, day),
            when(~is_sighting, col("book_key")),
        ]
        aggregated_df = batch_df.groupBy(*group_keys).agg(
            count_if(is_sighting).alias("sightings"),
            collect_set(day).alias("new_days"),
            collect_set("next_day").alias("next_days"),
            F.min(when(col("is_first"), day)).alias("new_first"),
        )
        # If a book's first-seen day changed, the old one is the earliest known day after a new day.
        earliest_known_day = array_min(array_except("next_days", "new_days"))
        first_seen_df = aggregated_df.withColumn(
            "old_first", when(isnotnull("new_first"), earliest_known_day)
        )
        days_df = first_seen_df.withColumn(
            "day", explode(array_append("new_days", col("old_first")))
        )
        is_first = day.eqNullSafe(col("new_first"))
        was_first = day.eqNullSafe(col("old_first"))
        return days_df.filter(day != _ALREADY_COLLECTED_DAY).select(
            date_from_unix_date(day).alias("fetch_day"),
            "sightings",
            (~is_sighting & ~was_first).cast("int").alias("distinct_books"),
            (is_first.cast("int") - was_first.cast("int")).alias("new_books"),
        )
