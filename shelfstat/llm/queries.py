"""Queries that run each corpus operator with production parameters on a full table in ``data_dir``.

The queries return digests and counts instead of the operators' texts and token ids. Where a result
can be expressed in SQL, a brute-force DuckDB reference query for small datasets is given alongside.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfstat.llm import chat, stages
from shelfstat.llm.curriculum import (
    assign_round_robin_schedules,
    plan_curriculum,
    word_count,
)
from shelfstat.llm.frames import checkpoint_and_cleanup
from shelfstat.llm.html_text import extract_main_text
from shelfstat.llm.minhash import MinHash
from shelfstat.llm.multi_index import nearest_neighbours
from shelfstat.llm.near_dedup import find_near_duplicates
from shelfstat.llm.packing import pack_pieces
from shelfstat.llm.substring_dedup import remove_repeated_passages
from shelfstat.llm.suffix_dedup import remove_repeated_bytes
from shelfstat.llm.tables import load, load_with_parallelism
from shelfstat.llm.threshold_search import top_inner_products
from shelfstat.llm.toxicity import held_out, score_toxicity


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, parse them back, and hash their turns and loss text."""
    turns = conversations.withColumn("parts", chat.text_parts(col("text")))
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(col("text")),
            "loss": chat.extract_loss_text(col("text"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        size("attachments").alias("n_attachments"),
        "n_tokens",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(load_with_parallelism(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first training position, in position order."""
    docs = load(spark, data_dir, "documents")
    doc_sizes = checkpoint_and_cleanup(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    ).frame
    schedules = assign_round_robin_schedules(doc_sizes)
    plan = plan_curriculum(
        doc_sizes, schedules, size=col("size"), identity=("doc_id", "size")
    )
    columns = "doc_id", "size", "source_size", "target", "taken"
    mix = plan.select(*columns, array_min("positions").alias("first_position"))
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = stages.tokenize_documents(
        load_with_parallelism(spark, data_dir, "documents")
    )
    digest = crc32("ids").alias("ids_crc32")
    digests = pieces.select("doc_id", "start", "length", digest, "doc_tokens")
    return pack_pieces(digests, stages.SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    model = stages.fit_toxicity_model(
        spark, load(spark, data_dir, "documents"), data_dir
    )
    scored = score_toxicity(
        load_with_parallelism(spark, data_dir, "documents"), model, threshold=0.3
    )
    is_held_out = held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", is_held_out, "score", "predicted")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and 80% similarity."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), MinHash(shingle_words=4, percent=80)
    )


def hashed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


EXACT_TOP_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM quantized query JOIN quantized candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 integer inner products for each vector whose id is divisible by 20."""
    embeddings = load(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20, scale=64
    )


SUFFIX_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, regexp_extract_all(hex(text), '..') AS octets FROM documents
), octets AS (
    SELECT doc_id, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(octet, '') OVER ahead AS content
    FROM octets
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
), judged AS (
    SELECT doc_id, place, octet, strlen(content) = 2 * 100
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM judged WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING)
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER in_order AS opens_span
    FROM covered WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(octet) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 100-byte substrings, keeping first occurrences."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, min_bytes=100).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _removed_token_count().alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER behind AS removed
    FROM judged WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 35-word passages."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(regexp_replace(kept_text, r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(docs, min_words=35).select(
        "doc_id",
        "n_words",
        _removed_token_count().alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _removed_token_count() -> Column:
    return aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
