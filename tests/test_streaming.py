"""Tests for streaming jobs with late-arriving data, failures and restarts."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfstat import schemas, settings
from shelfstat.queries.streams import STREAM_DAILY_NEW_BOOKS_SQL
from shelfstat.sources.archive import unpack_exports_to_scratch
from shelfstat.sources.tables import table_path
from shelfstat.streaming.backfill import backfill, process_available_files
from shelfstat.streaming.collection import CleanBooks, CollectPages, IngestCsvFiles
from shelfstat.streaming.monitoring import HourlyFetchHealth, ListingEnds
from shelfstat.streaming.reports import CategoryStats, DailyNewBooks, TopPopular
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.odd_data import read_rows, write_table

TABLE_NAME_BY_SCHEMA = {schema: name for name, schema in schemas.TABLES.items()}


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes one input file, resumes the job and returns its result."""

    def write_and_run(job, *records):
        input_dir = tmp_path / "inbox"
        file_name = f"{len(list(input_dir.glob('*')))}.parquet"
        write_table(
            input_dir / file_name, TABLE_NAME_BY_SCHEMA[job.schema], list(records)
        )
        return job.run(str(input_dir))

    return write_and_run


def make_observation(seq, url, day=1, votes=10, rating="8"):
    fields = {
        "tag": "小说",
        "title": url,
        "rating": rating,
        "rating_people": str(votes),
        "url": url,
    }
    return {"seq": seq, "fetched_at": datetime(2026, 3, day, 23, tzinfo=UTC), **fields}


@pytest.mark.parametrize(
    "kind",
    [
        CollectPages,
        IngestCsvFiles,
        CleanBooks,
        CategoryStats,
        TopPopular,
        HourlyFetchHealth,
        ListingEnds,
        DailyNewBooks,
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, kind
):
    job_kwargs = (
        {"collection": table_path(odd_dir, "raw_books")}
        if kind is DailyNewBooks
        else {}
    )
    make_job = partial(kind, spark, **job_kwargs)
    if kind is IngestCsvFiles:
        input_dir = unpack_exports_to_scratch(spark, odd_dir, "raw_csv_files")
    else:
        input_dir = str(tmp_path / "inbox")
        table = TABLE_NAME_BY_SCHEMA[kind.schema]
        for part in range(7):
            records = read_rows(odd_dir, table)[part::7]
            write_table(tmp_path / "inbox" / f"{part}.parquet", table, records)

    class FailingJob(kind):
        def write_batch(self, batch, version):
            super().write_batch(batch, version)
            if version == 1:
                raise RuntimeError("killed")

    store_dir = str(tmp_path / "store")
    with pytest.raises(StreamingQueryException, match="killed"):
        FailingJob(spark, store_dir, **job_kwargs).run(input_dir, files_per_batch=3)
    restarted_df = make_job(store_dir).run(input_dir, files_per_batch=3)
    single_batch_df = process_available_files(
        make_job(str(tmp_path / "at-once")), input_dir, batches=1
    )
    assert not single_batch_df.isEmpty()
    assert_same_rows(restarted_df, rows(single_batch_df))


def test_empty_input_returns_empty_tables_but_preserves_existing_rows(
    spark, tmp_path, deliver
):
    job = CleanBooks(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert job.run(str(input_dir)).count() == 0
    assert deliver(job, make_observation(1, "a")).count() == 1
    (input_dir / "0.parquet").unlink()
    assert job.run(str(input_dir)).count() == 1


def test_multi_batch_backfill_matches_reference_sql(spark, odd_dir, tmp_path):
    job = DailyNewBooks(spark, str(tmp_path), table_path(odd_dir, "raw_books"))
    daily_counts_df = backfill(job, table_path(odd_dir, "recrawl_books"), batches=6)
    assert job.days.next_version() >= 6
    assert_matches_sql(daily_counts_df, odd_dir, STREAM_DAILY_NEW_BOOKS_SQL)


def test_late_record_with_lower_seq_moves_book_between_catalog_and_quarantine(
    spark, tmp_path, deliver
):
    job = CleanBooks(spark, str(tmp_path / "store"))
    catalog_df = deliver(
        job, make_observation(5, "a"), make_observation(6, "b", votes=2)
    )
    assert rows(catalog_df.select("seq")) == [(5,)]
    catalog_df = deliver(
        job, make_observation(1, "a", rating="暂无"), make_observation(2, "b")
    )
    assert rows(catalog_df.select("seq")) == [(2,)]
    assert rows(job.quarantine().select("seq", "reason", "rating")) == [
        (1, "invalid_rating", "暂无")
    ]


def test_vote_decrease_promotes_lower_ranked_book_into_top_n(spark, tmp_path, deliver):
    job = TopPopular(spark, str(tmp_path / "store"), n=2, depth=3)

    def ingest_and_rank(day, **votes):
        records = [
            make_observation(10 * day + ord(url), url, day, count)
            for url, count in votes.items()
        ]
        return "".join(row[1] for row in sorted(rows(deliver(job, *records))))

    assert ingest_and_rank(day=2, a=90, b=80, c=70, d=60, e=50) == "ab"
    assert ingest_and_rank(day=3, a=20, f=55) == "bc"
    assert ingest_and_rank(day=4, b=30) == "cd"
    assert ingest_and_rank(day=1, c=10, g=75) == "gc"


def test_late_page_retracts_or_updates_listing_end_signal(spark, tmp_path, deliver):
    def make_page(start, html="<p>No more books.</p>"):
        return {
            "page_seq": start,
            "crawl_id": 1,
            "tag": "小说",
            "page_start": start,
            "html": html,
        }

    job = ListingEnds(spark, str(tmp_path / "store"))
    assert rows(deliver(job, make_page(0), make_page(40), make_page(60, None))) == [
        (1, "小说", 0, 40)
    ]
    assert (
        rows(deliver(job, make_page(20, "<li class=subject-item><h2><a>A book</a>")))
        == []
    )
    assert rows(deliver(job, make_page(80))) == [(1, "小说", 40, 80)]


def test_late_observation_reassigns_new_book_to_first_seen_day(
    spark, tmp_path, deliver
):
    collection_path = write_table(
        tmp_path / "raw.parquet", "raw_books", [make_observation(0, "old")]
    )
    job = DailyNewBooks(spark, str(tmp_path / "store"), collection_path)

    def ingest_and_count_by_day(*records):
        return {day.day: tuple(counts) for day, *counts in rows(deliver(job, *records))}

    assert ingest_and_count_by_day(
        make_observation(1, "new", day=5), make_observation(2, "old", day=5)
    ) == {5: (2, 2, 1)}
    late_records = [
        make_observation(1, "new", day=5),
        make_observation(3, "new", day=5),
        make_observation(4, "new", day=2),
    ]
    assert ingest_and_count_by_day(*late_records) == {2: (1, 1, 1), 5: (3, 2, 0)}


def test_daily_counts_handle_nulls_duplicates_and_collection_updates(
    spark, tmp_path, deliver
):
    collection_dir = tmp_path / "raw"
    write_table(
        collection_dir / "0.parquet", "raw_books", [make_observation(0, "old")] * 2
    )
    job = DailyNewBooks(spark, str(tmp_path / "store"), str(collection_dir))

    def ingest_and_count_by_day(*records):
        return {day.day: tuple(counts) for day, *counts in rows(deliver(job, *records))}

    incomplete_records = [
        make_observation(1, None, 4),
        make_observation(None, "", 4),
        make_observation(2, "x") | {"fetched_at": None},
    ]
    initial_records = [
        make_observation(1, "new", 4),
        make_observation(3, "new", 6),
        *incomplete_records,
        *incomplete_records,
    ]
    assert ingest_and_count_by_day(*initial_records) == {4: (3, 2, 2), 6: (1, 1, 0)}
    write_table(collection_dir / "1.parquet", "raw_books", [make_observation(9, None)])
    late_records = [
        *(make_observation(10 + day, "new", day) for day in (1, 2, 5)),
        make_observation(20, "old", 1),
        *initial_records,
    ]
    assert ingest_and_count_by_day(*late_records) == {
        1: (2, 2, 1),
        2: (1, 1, 0),
        4: (3, 2, 0),
        5: (1, 1, 0),
        6: (1, 1, 0),
    }


def test_collected_books_absent_from_stream_are_not_emitted(spark, tmp_path, deliver):
    emitted_keys = []

    class DailyNewBooksSpy(DailyNewBooks):
        def write_batch(self, batch, version):
            emitted_keys.extend(row.book_key for row in batch.collect())
            super().write_batch(batch, version)

    books = [make_observation(n, f"book {n}") for n in range(50)]
    collection_path = write_table(tmp_path / "raw.parquet", "raw_books", books)
    job = DailyNewBooksSpy(spark, str(tmp_path / "store"), collection_path)
    assert rows(
        deliver(job, books[0], make_observation(50, "new")).drop("fetch_day")
    ) == [(2, 2, 1)]
    assert set(emitted_keys) == {"book 0", "new"}


@pytest.mark.parametrize("kind", [DailyNewBooks, ListingEnds])
def test_incremental_batch_cost_is_independent_of_history_size(spark, tmp_path, kind):
    def make_record(n):
        page = {"page_seq": n, "crawl_id": n, "page_start": 0, "html": "<p>"}
        return make_observation(n, f"book {n}") | page

    def measure_incremental_batch(history_size):
        base_dir = tmp_path / str(history_size)
        table = TABLE_NAME_BY_SCHEMA[kind.schema]
        historical_records = list(map(make_record, range(history_size)))
        job_args = [
            write_table(base_dir / "raw.parquet", "raw_books", historical_records)
        ] * (kind is DailyNewBooks)
        job = kind(spark, str(base_dir / "store"), *job_args)
        write_table(base_dir / "inbox" / "past.parquet", table, historical_records)
        job.run(str(base_dir / "inbox"))
        # Corrupt the datasets that grow with history so the batch fails if it reads them.
        for file in [
            base_dir / "raw.parquet",
            *base_dir.glob("store/signals/*/*.parquet"),
        ]:
            file.write_text("spoiled on purpose")
        write_table(
            base_dir / "inbox" / "new.parquet", table, [make_record(0), make_record(-1)]
        )
        query = job.start(str(base_dir / "inbox"))
        query.awaitTermination()
        assert {path.name for path in base_dir.glob("store/*")} <= {
            "checkpoint",
            "days",
            "signals",
        }
        [progress] = query.recentProgress
        return progress.numInputRows, [
            state.numRowsUpdated for state in progress.stateOperators
        ]

    assert measure_incremental_batch(3) == measure_incremental_batch(300)


def test_csv_ingestion_handles_large_files_wide_rows_and_special_characters_in_paths(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    wide_row = "," * 21_000
    input_dir.mkdir()
    (input_dir / "1 [a] 100%.csv").write_text(f"header\n{wide_row}\nt\n")
    (input_dir / "2.csv").write_text(
        f"header\n{wide_row}\n" + 't,"two\nlines"\n' * 5000
    )
    job = IngestCsvFiles(spark, str(tmp_path / "store"))
    size_limits = {
        settings.WHOLE_FILE_BYTES: "30000",
        "spark.sql.files.maxPartitionBytes": "9000",
    }
    with settings.defaults(spark, size_limits):
        result_df = job.run(str(input_dir)).drop("source_file")
    assert_same_rows(result_df, [(1, 1, 1, 1), (2, 5000, 5000, 1)])
