"""Tests that extra input columns never affect query results, even on internal name collisions.

The tables are synthetic; the nonsense word "grak" is a placeholder for a toxic term.
"""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfstat.llm import queries, stages
from shelfstat.llm.tables import load
from tests.compare import assert_same_rows, rows
from tests.llm import corpora

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def find_internal_column_names() -> list[str]:
    """Return every quoted word in the package source, a superset of its column names."""
    source = "".join(
        path.read_text() for path in Path(queries.__file__).parent.glob("*.py")
    )
    return sorted(set(re.findall(r'"([a-z_]+)"', source)))


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build small tables with a null in every column and a duplicate of the first row."""
    rng = random.Random(1)
    texts = [
        " ".join(corpora.words(rng, 60) + ["grak"] * (n % 5 == 4)) for n in range(60)
    ]
    texts += [texts[0] + " more", texts[1][:300], ""]
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "x",
                "source": "ab"[n % 2],
                "n_chars": len(text),
            }
            for n, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": n, "toxic": int("grak" in text)} for n, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": n, "url": "u", "html": f"<p>{texts[n]}"} for n in range(9)
        ],
        "embeddings": [
            {"vec_id": 20 * n, "embedding": [rng.gauss(0, 1) for _ in range(4)]}
            for n in range(30)
        ],
        "conversations": [
            {"conv_id": n // 4, "turn": n % 3, "role": "assistant", "text": texts[n]}
            for n in range(9)
        ],
    }
    for table in tables.values():
        table += [
            table[0],
            *(row | {column: None} for row, column in zip(table[1:], table[0])),
        ]
    return {name: pa.Table.from_pylist(table) for name, table in tables.items()}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    """Write the tables without and with extra columns, uppercasing every other extra name."""
    base_dir = tmp_path_factory.mktemp("plain")
    wide_dir = tmp_path_factory.mktemp("crowded")
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, base_dir / f"{name}.parquet")
        extra_cols = [
            col for col in find_internal_column_names() if col not in table.column_names
        ]
        for col in [
            *extra_cols[::2],
            *map(str.upper, extra_cols[1::2]),
            "a.b",
            "c`d",
            "e f",
        ]:
            table = table.append_column(col, pa.array(["extra"] * len(table)))
        map_array = pa.array(
            [[("key", 1)]] * len(table), pa.map_(pa.string(), pa.int64())
        )
        pq.write_table(
            table.append_column("a map", map_array), wide_dir / f"{name}.parquet"
        )
    return str(base_dir), str(wide_dir)


def chat_digests(spark, folder):
    return queries.chat_digests(load(spark, folder, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        chat_digests,
        queries.page_texts,
        queries.curriculum_mix,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.suffix_dedup,
        queries.hashed_neighbours,
        queries.near_duplicate_groups,
        queries.substring_dedup,
        queries.exact_top_products,
    ],
)
def test_queries_ignore_extra_columns(spark, folders, query):
    base_df, wide_df = (query(spark, folder) for folder in folders)
    expected = rows(base_df)
    assert expected and wide_df.dtypes == base_df.dtypes
    assert_same_rows(wide_df, expected)


def test_pipeline_ignores_extra_columns(spark, folders):
    base_df, wide_df = (
        corpus_pipeline.run(spark, folder).select("doc_id", "start", "ids")
        for folder in folders
    )
    assert_same_rows(wide_df, rows(base_df))


@pytest.mark.parametrize(
    "stage, kept", [(stages.remove_near_copies, 1), (stages.remove_shared_passages, 40)]
)
def test_heavily_duplicated_row_preserves_unhashable_columns(
    spark, as_if_large, stage, kept
):
    docs_df = spark.range(40).selectExpr(
        "7L AS doc_id", "'a b' AS text", "map('k', 1) AS `a.b`"
    )
    assert (
        list(map(tuple, stage(spark, docs_df, "").collect()))
        == [(7, "a b", {"k": 1})] * kept
    )
