"""Pipeline stages from raw documents to packed training sequences, with production parameters.

Each stage takes the Spark session, the previous stage's documents and the data directory. All
stages except packing preserve the input columns.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    length,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from shelfstat.llm.curriculum import (
    assign_round_robin_schedules,
    plan_curriculum,
    training_order,
    word_count,
)
from shelfstat.llm.frames import named, checkpoint_and_cleanup, unwrap_rows, wrap_rows
from shelfstat.llm.near_dedup import drop_near_duplicates
from shelfstat.llm.packing import pack_pieces
from shelfstat.llm.substring_dedup import remove_repeated_passages
from shelfstat.llm.tables import load
from shelfstat.llm.tokenizing import tokenize_and_split
from shelfstat.llm.toxicity import ToxicityModel, drop_toxic, held_out, train_toxicity

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
PHASES = 4


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    return train_toxicity(
        docs, load(spark, data_dir, "labels").filter(~held_out(col("doc_id")))
    )


def tokenize_documents(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, keep, by_word=True
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. If none is labelled toxic, all are kept.

    Each row is classified on its full text alone, and null text is treated as empty.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, docs, data_dir))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near-duplicates (5-word shingles, 80% similarity).

    The row with the smallest id is kept, nulls last. Rows with no words are never grouped, so all
    of them are kept.
    """
    return drop_near_duplicates(docs)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 35-word passages that occur more than once, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none, including ones with null
    or empty text, are unchanged. Duplicate rows count as repeats of each other.
    """
    other_columns = struct(
        *(named(name) for name in docs.columns if name != "text")
    ).alias("others")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns)
    )
    is_changed = F.size("removed_spans") > 0
    kept_text = col("kept_text")
    updated = {
        "text": kept_text,
        "n_chars": when(is_changed, length(kept_text)).otherwise(col("others.n_chars")),
    }
    columns = (
        updated.get(name, col("others")[name]).alias(name) for name in docs.columns
    )
    return deduplicated.filter(~is_changed | kept_text.rlike(r"\S")).select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times by the curriculum.

    A null source is treated as its own source, duplicate rows are separate documents, and documents
    with no words are dropped.
    """
    keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    keyed_docs = wrap_rows(docs, **keys, source=col("source"))
    size = word_count(col("row.text"))
    plan = plan_curriculum(
        keyed_docs, assign_round_robin_schedules(docs), size=size, identity=list(keys)
    )
    # Checkpoint the ordered result to release the two upstream shuffles of the full texts.
    return checkpoint_and_cleanup(unwrap_rows(training_order(plan), {})).frame


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's packed pieces with token ``ids``, ``phase``, ``sequence_id`` and ``offset``.

    For documents stored in training order, that order is preserved at phase level: each quarter of
    the input files is packed separately, and sequences are numbered in phase order. Duplicate rows
    are each packed, null text produces only the end token, and other columns are ignored.
    """
    with_phase = docs.select("doc_id", "text", _phase_of_file(docs).alias("phase"))
    return pack_pieces(
        tokenize_documents(with_phase, keep=("doc_id", "phase")),
        SEQUENCE_TOKENS,
        "phase",
    )


def _phase_of_file(docs: DataFrame) -> Column:
    """Derive the phase from the file name, since Spark numbers a sorted table's files in order."""
    file_names = sorted(path.rpartition("/")[2] for path in docs.inputFiles())
    if not file_names:
        return lit(0)
    file_name = substring_index(input_file_name(), "/", -1)
    boundaries = {
        file_names[len(file_names) * phase // PHASES] for phase in range(PHASES)
    } - {file_names[0]}
    return sum(
        ((file_name >= boundary).cast("int") for boundary in sorted(boundaries)), lit(0)
    )
