"""CSV reading and writing, checked against Python's csv module on synthetic edge cases."""

import csv
import gzip
import random

import pytest

from shelfstat import settings
from shelfstat.sources import csv_files
from shelfstat.sources.archive import unpack_csv_archive
from tests.compare import assert_same_rows, rows
from tests.odd_data import make_csv_text

COLUMNS = ("a", "b", "c")


def random_cells(rng, count, alphabet=',,""\r\n\\ \t#x书😀\ufeff\x00\''):
    return [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 1, 2, 6])))
        for _ in range(count)
    ]


def padded(cells):
    return [cell or None for cell in (*cells, "", "")[: len(COLUMNS)]]


@pytest.fixture
def small_blocks(spark):
    """Lower the size limits so that a file of a few kilobytes is split across tasks."""
    limits = {
        settings.WHOLE_FILE_BYTES: "1000",
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.minPartitionNum": "100",
    }
    with settings.defaults(spark, limits):
        yield


@pytest.mark.parametrize("as_large_files", [False, True])
def test_records_are_read_exactly_and_numbered_in_order(
    spark, tmp_path, request, as_large_files
):
    if as_large_files:
        request.getfixturevalue("small_blocks")
    rng, expected, overlong = random.Random(3), [], []
    for file_id, size in {-4: 1500, 2: 10, 10: 3000}.items():
        records = [
            random_cells(rng, rng.choice([2, 3, 3, 3, 4, 5])) for _ in range(size)
        ]
        records[5] = ["a cell over several blocks", "x\n" * size]
        (tmp_path / f"{file_id}.csv").write_bytes(
            make_csv_text(rng, COLUMNS, records).encode()
        )
        valid_rows = [padded(cells) for cells in records if len(cells) <= 3]
        expected += [
            (file_id, record_no, *cells)
            for record_no, cells in enumerate(valid_rows, 1)
        ]
        overlong += [(file_id, cells) for cells in records if len(cells) > 3]

    result = csv_files.read_cells(spark, str(tmp_path), COLUMNS)
    blocks = (
        spark.read.parquet(*result.records.inputFiles())
        .select("block_start")
        .distinct()
    )
    assert (blocks.count() > 20) == as_large_files
    assert_same_rows(
        result.records.drop("source_file"),
        [(n, *row) for n, row in enumerate(expected, 1)],
    )
    assert result.record_count == len(expected)
    rejected = [
        (file_id, next(csv.reader([text])))
        for _, file_id, text in rows(result.set_aside)
    ]
    assert sorted(rejected) == sorted(overlong)


def test_stray_quote_in_large_file_does_not_corrupt_other_records(
    spark, tmp_path, small_blocks
):
    (tmp_path / "1.csv").write_text('a,b,c\nsingle,7",x\n' + '1,"2\n",3\n' * 1000)
    actual = csv_files.read_cells(spark, str(tmp_path), COLUMNS).records.select(
        *COLUMNS
    )
    assert_same_rows(actual, [("single", '7"', "x")] + [("1", "2\n", "3")] * 1000)


def test_split_and_whole_file_reads_match_with_malformed_quoting(
    spark, tmp_path, request
):
    rng, wide_row = random.Random(6), "x," * 21_000
    malformed_rows = f'{wide_row}\n"",{wide_row}\r\n1,2,3,\nt,"open\n'
    (tmp_path / "0.csv").write_text(f"a,b,c\n{malformed_rows}" + "4,5\n" * 999)
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b'a,b,c\n"packed\ncell"'))
    for file_id in range(2, 40):
        noise = "".join(rng.choices('""",,\n\n\rx 书', k=rng.randrange(1000, 4000)))
        (tmp_path / f"{file_id}.csv").write_bytes(f"\ufeff{noise}".encode())

    def read_sorted_rows():
        result = csv_files.read_cells(spark, str(tmp_path), COLUMNS)
        return [
            sorted(rows(df.drop("source_file")))
            for df in (result.records, result.set_aside)
        ]

    records, rejected = read_sorted_rows()
    assert [row[3] for row in records[:1000]] == ["4"] * 999 + ["packed\ncell"]
    assert [text for _, text in rejected[:4]] == [
        f'"",{wide_row}',
        "1,2,3,",
        't,"open',
        wide_row,
    ]
    request.getfixturevalue("small_blocks")
    assert read_sorted_rows() == [records, rejected]


def test_header_is_first_non_blank_line(spark, tmp_path):
    input_dir = tmp_path / "export 100% 书"
    input_dir.mkdir()
    (input_dir / "no number.csv").write_bytes(b'\r\n \t\nw,x,y,z,too many\n""\n\n,,\n1')
    result = csv_files.read_cells(spark, str(input_dir), COLUMNS)
    expected = [(None, 1, None), (None, 2, None), (None, 3, "1")]
    assert_same_rows(result.records.select("file_id", "record_no", "a"), expected)
    assert result.set_aside.isEmpty()


def test_cells_longer_than_parser_buffer_are_not_truncated(spark, tmp_path):
    cell = "书,\n" * 700_000
    (tmp_path / "1.csv").write_bytes(
        f'a,b,c\r\n"{cell}",2,3\r\n"{cell}",2,3,,\r\n'.encode()
    )
    result = csv_files.read_cells(spark, str(tmp_path), COLUMNS)
    assert rows(result.records.select(*COLUMNS)) == [(cell, "2", "3")]
    assert result.set_aside.count() == 1


def test_file_without_multiline_cells_is_splittable(spark, tmp_path):
    rng = random.Random(4)
    records = [
        random_cells(rng, rng.choice([2, 3, 3, 4]), ',"\\ x书') for _ in range(2000)
    ]
    (tmp_path / "1.csv").write_bytes(make_csv_text(rng, COLUMNS, records).encode())
    with settings.defaults(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = csv_files.read_cells(spark, str(tmp_path), COLUMNS, multi_line=False)
    assert len(result.records.inputFiles()) > 5
    valid_rows = enumerate((padded(cells) for cells in records if len(cells) <= 3), 1)
    assert_same_rows(
        result.records.select("record_no", *COLUMNS),
        [(n, *row) for n, row in valid_rows],
    )


def test_na_markers_are_null_only_in_raw_exports(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        'header\nNA,"nan", NA,None,2012.0,39元,8.5,1e30\n', "utf-8"
    )
    raw = csv_files.read_raw_csv(spark, str(tmp_path)).records
    assert rows(raw)[0][4:] == (
        None,
        None,
        " NA",
        None,
        "2012.0",
        "39元",
        "8.5",
        "1e30",
        None,
    )
    books = csv_files.read_books_csv(spark, str(tmp_path)).records
    assert rows(books)[0][4:] == ("NA", "nan", " NA", "None", 2012, None, 8.5, None)


@pytest.mark.parametrize("single_file", [False, True])
def test_written_files_preserve_cells_and_row_order(spark, tmp_path, single_file):
    rng = random.Random(5)
    records = [random_cells(rng, 3) for _ in range(3000)]
    shuffled = rng.sample(
        [(seq, *cells) for seq, cells in enumerate(records)], len(records)
    )
    df = spark.createDataFrame(shuffled, "seq int, a string, b string, c string")
    output_dir = tmp_path / "out"
    csv_files.write_table_csv(df.limit(7), str(output_dir), COLUMNS)
    with settings.defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        count = csv_files.write_table_csv(
            df, str(output_dir), COLUMNS, ["seq"], single_file=single_file
        )

    files = sorted(output_dir.glob("*.csv"))
    written = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file)
        assert header == ["\ufeffa", "b", "c"]
        written += body
    assert (len(files) == 1) == single_file
    assert (count, written) == (len(records), records)
    read_back = csv_files.read_cells(spark, str(output_dir), COLUMNS).records.orderBy(
        "seq"
    )
    assert_same_rows(read_back.select(*COLUMNS), map(padded, records), ordered=True)


def test_archive_is_unpacked_byte_for_byte(spark, tmp_path):
    output_dir = tmp_path / "exports 书"
    contents = [(-1, "\ufeffa\r\nb"), (2, None), (3, "")]
    archive = spark.createDataFrame(contents, "file_id bigint, content string")
    unpack_csv_archive(archive, str(output_dir))
    assert {f.name: f.read_bytes() for f in output_dir.iterdir()} == {
        "-1.csv": contents[0][1].encode()
    }
