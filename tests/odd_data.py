"""Small edge-case tables. All books, names, URLs and malformed pages are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfstat.schemas import CLEAN_COLUMNS, RAW_FIELDS, TABLES

HOT_URL = "https://books.example/hot"
TAGS = ["小说", "小说", "小说", "历史", "Art", "art", " art", "😀", "～", ""]
WORDS = ["山河", "星海", "夜雨", "长街", "Old", "sea", "第2版", "𠀀𠀁", "的"]
BLANKS = [None, "", " ", "\u3000\t"]
EDGE_CASE_TEXT = [
    *BLANKS,
    "NA",
    "nan",
    'a "b", c',
    "x\r\ny",
    "z\r",
    "c:\\",
    "#1",
    "\u200b",
]
AUTHORS = [
    "甲",
    "甲",
    "甲",
    " 甲\xa0",
    "乙",
    "丙",
    "Ann",
    "ann",
    "未知",
    " 未知 ",
    "",
    "\x1f",
    None,
]
PUBLISHERS = ["青石社", "青石社 ", "Books, Ltd.", "云社", "2012", "", "\u2003", None]
DATES = [
    "2012-8-1",
    "1990年",
    "May 2026",
    "2027",
    "1899",
    "２０１２",
    "9787020024",
    "",
    None,
]
PRICES = ["39.50元", "JPY 1,280", "12,50 €", "３９元", ".5", "20.", "免费", "", None]
BAD_RATINGS = ["10.1", "-1", "8d", "NaN", "1e999", "", None]
RATINGS = ["9.1", "9.1", "8.0", "8", "7.5", "10", "0", " 6.5\t", "85e-1", *BAD_RATINGS]
VOTES = [
    "1520",
    "1000",
    "77",
    "77",
    "10",
    "9",
    "12.9",
    "1e3",
    "+25",
    "1,234",
    "9" * 20,
    "",
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows as one Parquet file with the schema of the table ``name``."""
    fields = [field.split() for field in TABLES[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir``. Those missing from ``tables`` are written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables, with unordered signed 64-bit IDs and a third of rows on one hot key."""
    rng = random.Random(seed)
    recrawl_records = [
        {
            "seq": seq,
            "fetched_at": _random_timestamp(rng),
            **_random_raw_record(rng, first_book=40),
        }
        for seq in _ids(rng, 300)
    ]
    crawls = [
        {"crawl_id": crawl_id, "tags": rng.choices([*TAGS, None], k=tag_count)}
        for crawl_id, tag_count in zip(_ids(rng, 4), [6, 4, 2, 0], strict=True)
    ]
    pages = [_random_page(rng, page_seq, crawls) for page_seq in _ids(rng, 220)]
    return {
        "crawls": crawls,
        "listing_pages": pages,
        "pages": [
            {"page_id": page["page_seq"], "html": page["html"]} for page in pages
        ],
        "raw_books": [
            {"seq": seq, **_random_raw_record(rng)} for seq in _ids(rng, 400)
        ],
        "recrawl_books": recrawl_records
        + rng.choices(recrawl_records, k=40)
        + recrawl_records[:1] * 30,
        "books": [{"seq": seq, **_random_book(rng)} for seq in _ids(rng, 400)],
        "raw_csv_files": _random_archive(rng, RAW_FIELDS, _random_raw_record),
        "books_csv_files": _random_archive(rng, CLEAN_COLUMNS, _random_exported_book),
    }


def make_csv_text(
    rng: random.Random, header: tuple[str, ...], records: list[list]
) -> str:
    """Build CSV text with mixed line endings and quoting, blank lines, and sometimes a BOM."""
    text = rng.choice(["", "\ufeff"])
    for record in [list(header), *records]:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        text += line.getvalue()[:-2] + rng.choice(
            ["\n", "\r\n", "\r\n", "\n\n", "\r\n \t\r\n"]
        )
    return text if rng.random() < 0.5 else text.rstrip("\r\n")


def _ids(rng: random.Random, count: int) -> list[int]:
    return [rng.randrange(-(2**63), 2**63) for _ in range(count)]


def _random_timestamp(rng: random.Random) -> datetime | None:
    start = datetime(2026, 3, 1, 23, 40, tzinfo=UTC)
    return (
        None
        if rng.random() < 0.1
        else start + timedelta(minutes=200 * rng.randrange(25))
    )


def _random_title(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXT)
    return rng.choice(["", " ", "-"]).join(rng.choices(WORDS, k=rng.randint(1, 4)))


def _random_raw_record(rng: random.Random, first_book: int = 0) -> dict:
    book_url = f"https://books.example/{first_book + rng.randrange(90)}"
    return {
        "tag": rng.choice(TAGS),
        "title": _random_title(rng),
        "author": rng.choice(AUTHORS),
        "publisher": rng.choice(PUBLISHERS),
        "pub_date": rng.choice(DATES),
        "price": rng.choice(PRICES),
        "rating": rng.choice(RATINGS),
        "rating_people": rng.choice([*VOTES, *map(str, rng.sample(range(5000), 8))]),
        "url": rng.choices(
            [HOT_URL, book_url, book_url + "\r", "", None], [7, 9, 1, 2, 2]
        )[0],
    }


def _random_book(rng: random.Random) -> dict:
    prices = [rng.randint(40, 200) / 4 for _ in range(12)]
    ratings = [rng.randint(38, 98) / 10 for _ in range(6)]
    return {
        "tag": rng.choice([*TAGS, None]),
        "title": _random_title(rng),
        "author": rng.choice(AUTHORS),
        "publisher": rng.choice(PUBLISHERS),
        "pub_year": rng.choice([None, 1989, 1990, 2026, 2027, rng.randint(2000, 2012)]),
        "price": rng.choice([None, 0.0, -3.0, 2012.0, *prices]),
        "rating": rng.choice([0.0, 9.0, 10.0, 8.075, *ratings]),
        "rating_people": rng.choice([10, 10, 999, 1000, 2**40, rng.randint(10, 5000)]),
    }


def _random_exported_book(rng: random.Random) -> dict:
    book = _random_book(rng)
    if rng.random() < 0.4:
        column = rng.choice(["pub_year", "price", "rating", "rating_people"])
        book[column] = rng.choice([None, "2012.0", "39元", "-1", " 7 ", "nan", "3e3"])
    return book


def _random_archive(
    rng: random.Random, header: tuple[str, ...], make_record
) -> list[dict]:
    def make_cells() -> list:
        length = len(header) + rng.choice([0] * 12 + [-5, -1, 1, 3])
        return [*make_record(rng).values(), *rng.choices(["", "extra"], k=3)][:length]

    sizes = [0, 1, 5, 30, 60, 120]
    texts = [
        make_csv_text(rng, header, [make_cells() for _ in range(size)])
        for size in sizes
    ]
    contents = [None, "", "\ufeff", *texts]
    file_ids = [9, 10, -2, *_ids(rng, len(contents) - 3)][::-1]
    return [
        {"file_id": i, "content": text}
        for i, text in zip(file_ids, contents, strict=True)
    ]


def _random_page(rng: random.Random, page_seq: int, crawls: list[dict]) -> dict:
    items = "".join(
        _random_item_html(rng) for _ in range(rng.choice([0, 0, 0, 1, 3, 6]))
    )
    html = f'<html><ul><li><a href="/">首页</a></ul><h2>全部</h2><ul>{items}</ul><p>1 < 2</html>'
    truncated = html[
        : rng.choice([i for i, char in enumerate(html) if html[i : i + 2] == "</"])
    ]
    return {
        "page_seq": page_seq,
        "crawl_id": rng.choice(
            [crawl["crawl_id"] for crawl in crawls + crawls[:1] * 3] + [5]
        ),
        "tag": rng.choice(TAGS),
        "page_start": rng.choice([*range(0, 160, 20), 980, 1000, 30]),
        "fetched_at": _random_timestamp(rng),
        "html": rng.choices([html, truncated, "", None], [8, 1, 1, 1])[0],
    }


def _random_item_html(rng: random.Random) -> str:
    book = {
        name: escape(value or "")
        for name, value in _random_raw_record(rng, first_book=60).items()
    }
    line_fields = [
        book[name] for name in ("author", "title", "publisher", "pub_date", "price")
    ]
    book["line"] = " / ".join(line_fields[rng.choice([0, 0, 0, 2, 3, 4]) :])
    fragment_variants = [
        ['<li class="subject-item">'] * 4
        + ["<LI id='a>b' CLASS='x subject-item'>", "<li class=Subject-Item>"],
        ["", '<a href="/cover"><img src=c.png></a>', "<ol><li>新<li><b>热</b></ol>"],
        [
            '<h2><a href="{url}" title="{title}">other</a></h2>',
            "<H2><b><A data-title=no\nHREF = '{url}'> {title} <i>&nbsp;续</i></A></b></H2>",
            '<h2>no link</h2><h2><a title="">{title}</a><a href="/second">second</a></h2>',
            "<h2>{title}</h2>",
        ],
        [
            '<div class="pub">\n {line}\n</div>',
            "<div class=pub-note>a/b</div>"
            "<div class=pub><div>[美] </div><!-- 1/2 --><br>{line}</div>",
            "",
        ],
        ['<span class="rating_nums"> {rating} </span>'] * 4 + [""],
        ['<span class="pl"> (<span>{rating_people}</span>人评价) </span>'] * 4 + [""],
        [
            "",
            "<script>x = '<li class=subject-item>'</script>",
            "<!-- <li class=subject-item> -->",
        ],
        ["</li>", "</li>", ""],
    ]
    return "".join(map(rng.choice, fragment_variants)).format(**book)
