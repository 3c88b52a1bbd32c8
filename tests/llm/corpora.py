"""Small synthetic corpora with duplicates, shared passages and edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row id version spans cut node size source.x slice salt rank bucket content".split()
)


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, some of them long, with UTF-8 characters of one to four bytes."""
    suffixes = ["", "", "é", "書", "😀", "Long" * 5]
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [f"w{word_id}{suffixes[word_id % len(suffixes)]}" for word_id in word_ids]


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def make_docs_with_repeats(seed: int) -> list[tuple[int, str | None]]:
    """Generate documents with shared passages, internal repetition, or little to no text."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    base_doc = words(rng, 200)
    docs = [words(rng, rng.randrange(120)) for _ in range(30)]
    docs += [words(rng, rng.randrange(50)) + passage + words(rng, 9) for _ in range(60)]
    docs += [replace_random_words(rng, base_doc, rng.randrange(6)) for _ in range(20)]
    docs += [
        passage[:34],
        passage[5:40],
        words(rng, 40) * 3,
        words(rng, 400, vocabulary=2),
    ]
    docs += [words(rng, 40_000) + base_doc[:80]]
    texts = [" ".join(doc) for doc in docs]
    texts += [
        "\n\t ".join(passage) + "\r\n",
        "a" * 450,
        "ha " * 90,
        "\x00" * 130,
        "",
        " \n",
        None,
    ]
    doc_ids = rng.sample(range(-50, 10**12), len(texts))
    return list(zip(doc_ids, texts, strict=True))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)
