"""Tests for batch job outputs, reports, idempotency and failure recovery."""

import csv
import logging
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from shelfstat import schemas
from shelfstat.operators.cleaning import CleaningRules
from shelfstat.operators.listings import Selectors
from shelfstat.plans import (
    analysis,
    cleaning,
    collection,
    full_report,
    incremental,
    learning,
)
from shelfstat.queries.collection import refresh_catalog_report
from shelfstat.queries.exports import CLEAN_RAW_CSV_SQL
from shelfstat.queries.streams import STREAM_INGEST_CSV_FILES_SQL
from shelfstat.sources.archive import unpack_csv_archive, unpack_exports_to_scratch
from shelfstat.sources.stored import KeyedTable, StoredTable
from shelfstat.sources.tables import load_table, table_path
from shelfstat.streaming.backfill import process_available_files
from shelfstat.streaming.collection import IngestCsvFiles
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.odd_data import read_rows, write_table


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def read_single_csv(directory):
    [path] = directory.glob("*.csv")
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file))


def test_collect_clean_and_analyze_chain_through_csv(spark, odd_dir, tmp_path):
    pages_path = table_path(odd_dir, "listing_pages")
    raw_csv = tmp_path / "raw_csv"
    for _ in range(2):
        collected = collection.collect_raw_books(
            spark, pages_path, str(tmp_path), single_file=True
        )
    header, *records = read_single_csv(raw_csv)
    assert tuple(header) == schemas.RAW_FIELDS
    assert records == [
        [cell or "" for cell in row[2:]] for row in sorted(rows(collected.table))
    ]
    assert collected.report == {"records_collected": len(records)}

    report = cleaning.clean_raw_csv(
        spark, str(raw_csv), str(tmp_path), single_file=True
    ).report
    header, *books = read_single_csv(tmp_path / "clean_csv")
    assert tuple(header) == schemas.CLEAN_COLUMNS
    assert [report["stages"][i]["rows_left"] for i in (0, -1)] == [
        len(records),
        len(books),
    ]
    assert [row["title"] for row in report["first_rows"]] == [
        book[1] for book in books[:10]
    ]
    column_profiles = report["numeric_columns"] + report["text_columns"]
    assert {row["column_name"] for row in column_profiles} == set(header)

    analyzed = analysis.analyze_books_csv(
        spark, str(tmp_path / "clean_csv"), str(tmp_path)
    )
    assert analyzed.report["rows"] == spark.table("books").count() == len(books)
    exports = {
        folder: read_single_csv(tmp_path / folder)
        for folder in analysis.EXPORT_FOLDERS.values()
    }
    assert {folder: ",".join(lines[0]) for folder, lines in exports.items()} == {
        "cat_count": "tag,book_count",
        "cat_rating": "tag,avg_rating,max_rating,min_rating",
        "rating_dist": "rating_range,cnt",
        "year_stat": "pub_year,cnt,avg_rating",
        "top_popular": "title,author,rating,rating_people",
    }
    top_by_votes = sorted(books, key=lambda book: -int(book[-1]))[:20]
    assert exports["top_popular"][1:] == [
        [*book[1:3], *book[-2:]] for book in top_by_votes
    ]


def test_publish_is_idempotent(spark, odd_dir, tmp_path):
    exports_dir = unpack_exports_to_scratch(spark, odd_dir, "books_csv_files")
    first = cleaning.publish_clean_catalog(spark, exports_dir, str(tmp_path))
    second = cleaning.publish_clean_catalog(spark, exports_dir, str(tmp_path))
    folders = {"stored": "catalog", "refused": "refused", "set_aside": "set_aside"}
    counts = {
        name: spark.read.parquet(str(tmp_path / f)).count()
        for name, f in folders.items()
    }
    assert first.report == second.report == counts
    assert all(counts.values())


def test_vote_count_overflow_does_not_fail_load(spark, tmp_path):
    csv_path = tmp_path / "1.csv"
    csv_path.write_text(
        "header\n" + "big,t,a,p,2000,1,9,9e18\n" * 2 + "refused,t,a,p,2000,1,9,3\n"
    )
    published = cleaning.publish_clean_catalog(spark, str(csv_path), str(tmp_path))
    assert_same_rows(published.table, [("big", 2, 0, None), ("refused", 0, 1, 0)])


def test_report_resumes_after_failure_and_reruns_stale_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    stored_pages = read_rows(odd_dir, "listing_pages")
    write_table(tmp_path / "pages" / "a.parquet", "listing_pages", stored_pages[:-5])

    def run_report(**options):
        paths = str(tmp_path / "pages"), str(tmp_path / "out")
        return full_report.catalog_report(spark, *paths, **options).report["stages_run"]

    with pytest.raises(RuntimeError, match="needs stage"):
        run_report(stage="analyze")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(analysis, "export_reports", stop)
        run_report()
    assert run_report() == ["analyze", "chart"]
    assert len(read_single_csv(tmp_path / "out" / "analyses" / "cat_count")) > 1
    assert len(list((tmp_path / "out").glob("analyses/tables/*/_SUCCESS"))) == 7
    assert len(list((tmp_path / "out").glob("charts/*/_SUCCESS"))) == 6
    assert run_report() == []
    (tmp_path / "out" / "charts" / "year_trend" / "_SUCCESS").unlink()
    (tmp_path / "out" / "analyses" / "year_stat" / "_SUCCESS").unlink()
    assert run_report() == ["analyze", "chart"]

    assert run_report(stage="clean", rules=CleaningRules(min_votes=500)) == ["clean"]
    assert run_report() == ["clean", "analyze", "chart"]
    write_table(tmp_path / "pages" / "b.parquet", "listing_pages", stored_pages[-5:])
    with pytest.raises(RuntimeError, match="needs stage"):
        run_report(stage="chart")
    assert run_report() == list(full_report.STAGES)


def test_pipeline_uses_custom_selectors_and_logs_all_analyses(spark, tmp_path, caplog):
    item = "<dd><b><a>Only book</a></b><span class=rating_nums>9</span><span class=pl>1000</span>"
    page = {"page_seq": 1, "tag": "小说", "html": item}
    pages_path = write_table(tmp_path / "pages.parquet", "damaged_pages", [page])
    with caplog.at_level(logging.INFO, "shelfstat"):
        full_report.catalog_report(
            spark, pages_path, str(tmp_path), selectors=Selectors("dd", "b a")
        )
    headings = [
        line.split()[2] for line in caplog.text.splitlines() if line.startswith("==")
    ]
    assert headings == list(analysis.ANALYSES)
    assert caplog.messages.count("Only book|NULL|9.0|1000") == 2


def test_writes_one_ordered_file_per_crawl_and_overwrites_old_output(
    spark, odd_dir, tmp_path
):
    (tmp_path / "raw_csv" / "file_id=1").mkdir(parents=True)
    inputs = table_path(odd_dir, "crawls"), table_path(odd_dir, "listing_pages")
    records = sorted(
        rows(collection.collect_crawl_files(spark, *inputs, str(tmp_path)).table)
    )
    folders = {int(path.name[8:]): path for path in tmp_path.glob("raw_csv/file_id=*")}
    assert set(folders) == {row[0] for row in records}
    for crawl_id, folder in folders.items():
        assert next(folder.glob("*.csv")).read_text("utf-8").startswith("\ufefftag,")
        assert read_single_csv(folder)[1:] == [
            list(row[5:]) for row in records if row[0] == crawl_id
        ]


@pytest.mark.parametrize("job", [cleaning.clean_table, incremental.append_new_records])
def test_rejects_records_with_missing_or_null_seq(spark, odd_dir, tmp_path, job):
    no_seq_path = str(tmp_path / "unordered")
    output_dir = tmp_path / "out"
    load_table(spark, odd_dir, "raw_books").drop("seq").write.parquet(no_seq_path)
    with pytest.raises(ValueError, match="seq"):
        job(spark, no_seq_path, str(output_dir))
    assert not output_dir.exists()
    with pytest.raises(PySparkException, match="no place in the order"):
        job(
            spark,
            write_table(tmp_path / "null.parquet", "raw_books", [{"url": "u"}]),
            str(output_dir),
        )


def test_mean_stays_exact_with_extreme_ratings(spark, tmp_path):
    ratings = {"a": 1e6, "b": 8e15, "c": 1e300}
    lines = [
        f"{tag},t,,,,,{r}"
        for tag, value in ratings.items()
        for r in (value, 8.1, 8.2, -value)
    ]
    lines += ["d,t,,,,,-1000000.01", "d,t,,,,,-2000000", "e,t,,,,,3", "e,t,,,,,-0.99"]
    (tmp_path / "1.csv").write_text("\n".join(["header", *lines]))
    overview_df = analysis.analyze_books_csv(
        spark, str(tmp_path / "1.csv"), str(tmp_path)
    ).table
    means_df = overview_df.filter("report = 'category_rating_stats'").select(
        "label", "rating"
    )
    assert dict(rows(means_df)) == {
        "a": 4.08,
        "b": 4.08,
        "c": 4.08,
        "d": -1500000.01,
        "e": 1.01,
    }


def test_rating_model_beats_baseline_on_low_variance_ratings(
    spark, sample_dir, tmp_path
):
    books_df = load_table(spark, sample_dir, "books")
    books_df.withColumn("rating", 8 + (books_df.rating - 8) / 20).write.parquet(
        str(tmp_path / "narrow")
    )
    report = learning.predict_rating(
        spark, str(tmp_path / "narrow"), str(tmp_path)
    ).report
    assert report["rmse"] < 0.9 * report["baseline_rmse"]


def test_append_new_records_is_idempotent(spark, odd_dir, tmp_path):
    first, second, third = (
        incremental.append_new_records(
            spark, table_path(odd_dir, name), str(tmp_path)
        ).report
        for name in ("raw_books", "recrawl_books", "recrawl_books")
    )
    assert second["added"] > 0
    assert third == {"added": 0, "total": first["added"] + second["added"]}


def test_upsert_never_overwrites_newer_record_with_older(spark, tmp_path):
    book = {
        "tag": "小说",
        "title": "first title",
        "rating": "7.0",
        "rating_people": "10",
        "url": "u",
    }
    store_dir = str(tmp_path / "store")
    raw_path = write_table(tmp_path / "raw.parquet", "raw_books", [{**book, "seq": 99}])
    incremental.load_live_catalog(spark, raw_path, store_dir)

    def upsert_rating(seq, day, rating):
        fetched_at = day and datetime(2026, 3, day, tzinfo=UTC)
        record = {
            **book,
            "seq": seq,
            "fetched_at": fetched_at,
            "title": "later title",
            "rating": rating,
        }
        batch_path = write_table(
            tmp_path / f"{seq}.parquet", "recrawl_books", [record, record]
        )
        [row] = incremental.upsert_latest_ratings(
            spark, batch_path, store_dir
        ).table.collect()
        assert row.title == "first title"
        return row.outcome, row.rating

    assert upsert_rating(seq=5, day=None, rating="7.5") == ("updated", 7.5)
    assert upsert_rating(seq=3, day=9, rating="8.0") == ("updated", 8.0)
    assert upsert_rating(seq=4, day=2, rating="6.0") == ("updated", 8.0)
    assert upsert_rating(seq=6, day=9, rating="7.0") == ("kept", 7.0)
    for _ in range(2):
        assert upsert_rating(seq=7, day=20, rating="暂无") == ("kept", 7.0)
    quarantine_df = KeyedTable(spark, f"{store_dir}/quarantine", ["seq"]).read()
    assert rows(quarantine_df.select("seq", "reason")) == [(7, "invalid_rating")]


def test_failed_or_repeated_refresh_does_not_double_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    expected = rows(refresh_catalog_report(spark, odd_dir))
    pages_path = table_path(odd_dir, "listing_pages")
    store_dir = str(tmp_path)
    incremental.start_catalog_report(spark, table_path(odd_dir, "raw_books"), store_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(StoredTable, "replace", stop)
        incremental.refresh_catalog_report(spark, pages_path, store_dir)
    for _ in range(2):
        assert_same_rows(
            incremental.refresh_catalog_report(spark, pages_path, store_dir).table,
            expected,
        )


def test_ml_jobs_save_models_and_report_metrics(spark, sample_dir, tmp_path):
    books_path = table_path(sample_dir, "books")
    rating_report = learning.predict_rating(
        spark, books_path, str(tmp_path / "rating")
    ).report
    assert rating_report["rmse"] < 0.9 * rating_report["baseline_rmse"]
    assert (
        learning.predict_category(spark, books_path, str(tmp_path / "tag")).report[
            "accuracy"
        ]
        > 0.45
    )
    assert len(list(tmp_path.glob("*/model"))) == 2
    learning.segment_books(spark, books_path, str(tmp_path))
    sizes = [
        row.books for row in spark.read.parquet(str(tmp_path / "segments")).collect()
    ]
    assert (len(sizes), sum(sizes)) == (8, len(read_rows(sample_dir, "books")))


def test_jobs_run_on_non_default_hadoop_filesystem(spark, odd_dir, tmp_path):
    mount_key = "fs.viewfs.mounttable.shelf.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    root = "viewfs://shelf/data"

    unpack_csv_archive(load_table(spark, odd_dir, "raw_csv_files"), f"{root}/exports")
    cleaned_df = cleaning.clean_raw_csv(spark, f"{root}/exports", root).table
    assert_matches_sql(cleaned_df.drop("seq"), odd_dir, CLEAN_RAW_CSV_SQL)
    ingested_df = process_available_files(
        IngestCsvFiles(spark, f"{root}/ingested"), f"{root}/exports"
    )
    assert_matches_sql(
        ingested_df.drop("source_file"), odd_dir, STREAM_INGEST_CSV_FILES_SQL
    )
