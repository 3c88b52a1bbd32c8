"""Tests for versioned, incrementally updated tables."""

import shutil

import pytest
from pyspark.errors import PySparkException

from shelfstat.sources import filesystem
from shelfstat.sources.stored import KeyedTable, StoredTable
from tests.compare import assert_same_rows


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.append(spark.range(2), version=0) == 2
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"), 1
        )
    assert table.next_version() == 1
    assert_same_rows(table.read(), [(0,), (1,)])

    for _ in range(2):
        table.append(spark.range(5, 6), version=1)
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(0,), (1,), (5,)])


def test_replace_supersedes_rows_but_keeps_old_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), version=0)
    table.replace(spark.range(7, 8), version=1)
    table.append(spark.range(9, 10), version=2)
    assert_same_rows(table.read(), [(7,), (9,)])
    assert_same_rows(table.read(version=0), [(0,)])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_upserts_survive_compaction_and_expiry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    expected = {}
    for version in range(6):
        table.upsert(
            spark.range(version, version + 3).selectExpr("id", f"{version} AS v"),
            version,
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert_same_rows(table.read(), expected.items())

    assert table.superseded_paths()
    for path in table.superseded_paths():
        shutil.rmtree(path)
    assert_same_rows(table.read(), expected.items())


def test_updates_skip_directory_listing_unless_version_hint_is_lost(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1), version=0)
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "finished_folders")
        for version in range(1, 5):
            table = StoredTable(spark, str(tmp_path))
            table.replace(
                table.read(version - 1).selectExpr("id + 1 AS id"), table.next_version()
            )
        assert table.versions() == [3, 4]
    filesystem.write_text_file(spark, f"{tmp_path}/_in_use", "00000")
    assert table.versions() == [3, 4]
    assert_same_rows(table.read(), [(4,)])
    assert_same_rows(table.read(version=1), [(1,)])
