"""Pipeline tests on a synthetic corpus, where "grak" is a placeholder for a toxic term."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfstat.llm import stages
from tests.llm import corpora

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

pytestmark = pytest.mark.usefixtures("tokenizer_file")


def write_folder(spark, folder, texts):
    texts_with_size = [(n, text, len(text or "")) for n, text in texts]
    docs = [
        (n, text, None, [None, "a", "b"][size % 3], size)
        for n, text, size in texts_with_size
    ]
    labels = [(n, int("grak" in (text or ""))) for n, text in texts]
    corpora.table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    corpora.table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    passage = " ".join(corpora.words(rng, 60))
    clean = {n: " ".join(corpora.words(rng, 100)) + "\n" for n in range(200)}
    clean |= {None: "no id", 200: None, 201: ""}
    toxic = {n: " ".join([*corpora.words(rng, 50), "grak"]) for n in range(300, 340)}
    near_duplicates = {400: clean[0].upper().replace("É", "é"), 401: clean[1] + "more"}
    overlapping = {2: clean[2] + passage, 3: f"{passage} {clean[3]}", 402: passage}
    texts = [*(clean | toxic | near_duplicates | overlapping).items(), (5, clean[5])]
    folder = write_folder(spark, tmp_path, texts)

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        result_df = spark.read.parquet(f"{folder}/{name}")
        assert name == "packing" or result_df.schema == docs_df.schema
        docs_df, stage_outputs[name] = result_df, result_df.collect()

    def count_doc_ids(stage):
        return Counter(row.doc_id for row in stage_outputs[stage])

    assert count_doc_ids("toxicity") == Counter(n for n, _ in texts if n not in toxic)
    assert count_doc_ids("near_dedup") == Counter([*clean, 402])
    assert {row.doc_id: row.text for row in stage_outputs["substring_dedup"]} == clean
    assert all(
        row.n_chars == len(row.text or "") for row in stage_outputs["substring_dedup"]
    )
    assert set(stage_outputs["mixing"]) < set(stage_outputs["substring_dedup"])
    assert 1 < max(count_doc_ids("mixing").values()) <= 3
    assert count_doc_ids("packing") == count_doc_ids("mixing")


def test_packing_preserves_phase_order_of_sorted_files(spark, tmp_path):
    docs_df = spark.range(400, numPartitions=8).selectExpr(
        "id AS doc_id", "repeat('a ', 300) AS text"
    )
    docs_df.write.parquet(str(tmp_path / "mixed"))
    pieces_df = stages.pack_sequences(
        spark, spark.read.parquet(str(tmp_path / "mixed")), ""
    )
    phases = [row.doc_id // 100 for row in pieces_df.orderBy("sequence_id").collect()]
    assert phases == sorted(list(range(4)) * 100)


def test_run_on_tiny_and_empty_corpora(spark, tmp_path):
    tiny_dir = write_folder(spark, tmp_path / "tiny", [(1, "a b"), (2, "A b")])
    assert [
        row.doc_tokens for row in corpus_pipeline.run(spark, tiny_dir).collect()
    ] == [3]
    assert (
        corpus_pipeline.run(
            spark, write_folder(spark, tmp_path / "empty", [])
        ).collect()
        == []
    )
