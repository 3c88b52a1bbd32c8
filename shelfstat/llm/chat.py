"""Format conversations of typed content parts as training text using only Column expressions.

Each turn is rendered as ``<|turn|>role<|content|>...<|end|>``, with newlines between its parts.
Text parts are inlined. Image, audio and document parts are replaced with placeholders such as
``<|image_2|>``, numbered across the conversation, and recorded with their expanded token counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from shelfstat.llm.frames import named
from shelfstat.scaling.ordering import sum_preceding

PART_TYPE = """struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>"""
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"

# Matches the first character of a control token at any escape depth: anything starting with "<|",
# plus the "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]" and "[/INST]" markers of other templates.
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>|/?SYS>>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove one level of escaping. This is the exact inverse of :func:`escape`."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type and estimates its token count. Override methods for other models.

    An attachment with a missing or non-positive size counts as one unit.
    """

    image_patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 256
    text_bytes_per_token: float = 4.0

    def visit(self, part: Column) -> Column:
        """Return a part's ``kind`` (null for text), ``text`` and ``tokens``. Null type is text."""
        kind = lower(coalesce(part["type"], lit("text")))
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    def text(self, part: Column) -> Column:
        """Escape a text part and estimate its token count from its byte length."""
        text = coalesce(part["text"], lit(""))
        tokens = ceil(octet_length(text) / self.text_bytes_per_token)
        return _rendered_part(None, escape(text), tokens)

    def image(self, part: Column) -> Column:
        """Render an image part at one token per patch."""
        patch_cols = _unit_count(part["width"] / self.image_patch_pixels)
        patch_rows = _unit_count(part["height"] / self.image_patch_pixels)
        return _rendered_part("image", lit(""), patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        """Render an audio part at a fixed number of tokens per second."""
        seconds = when(part["seconds"] < 1e9, part["seconds"])
        return _rendered_part(
            "audio", lit(""), _unit_count(seconds * self.audio_tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        """Render a document or unknown part type at a fixed number of tokens per page."""
        tokens = _unit_count(part["pages"]) * self.document_tokens_per_page
        return _rendered_part("document", lit(""), tokens)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
) -> DataFrame:
    """Return ``conv_id, text, loss_spans, attachments, n_tokens`` for each conversation.

    ``loss_spans`` locate the text parts of ``trained_role`` with zero-based offsets, in both code
    points and UTF-8 bytes. ``attachments`` hold each placeholder's ``start``, ``kind``, ``uri`` and
    ``tokens``. ``n_tokens`` sums the parts' token counts plus one token per marker and role.

    Turns are ordered by turn number (nulls last), then role and content, and are not deduplicated.
    Null roles, texts and part lists are treated as empty. Rows with a null id form one
    conversation. Text is never truncated, so a conversation must fit in one row. Other columns are
    ignored, and empty input returns no rows.
    """
    turns_df = turns.select(
        named(id_col).alias("conv_id"),
        named(turn_col).alias("turn"),
        coalesce(named(role_col), lit("")).alias("role"),
        named(parts_col).alias("parts"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    content = when(F.size("parts") > 0, col("parts")).otherwise(array(lit(None)))
    parts_df = turns_df.withColumn("turn", row_number().over(turn_window)).select(
        *("conv_id", "turn", "role", F.size(content).alias("n_parts")),
        posexplode(content).alias("part_no", "part"),
    )
    visited_df = parts_df.withColumns(
        {"seen": visitor.visit(col("part")), "uri": col("part.uri")}
    )

    part_window = Window.partitionBy("conv_id").orderBy("turn", "part_no")
    kind = col("seen.kind")
    is_first_part = col("part_no") == 0
    placeholder = concat(
        lit("<|"), kind, lit("_"), count(kind).over(part_window), lit("|>")
    )
    header = concat(lit(TURN), escape(col("role")), lit(CONTENT))
    rendered_df = visited_df.select(
        *("conv_id", "turn", "part_no", "uri", kind),
        when(is_first_part, header).otherwise("\n").alias("before"),
        coalesce(placeholder, "seen.text").alias("body"),
        when(col("part_no") == col("n_parts") - 1, END).otherwise("").alias("after"),
        (col("seen.tokens") + when(is_first_part, 4).otherwise(0)).alias("cost"),
        col("seen.tokens"),
        (kind.isNull() & (col("role") == trained_role)).alias("trained"),
    )
    fragment = concat("before", "body", "after")
    offsets_df = rendered_df.withColumns(
        {
            "start": sum_preceding(length(fragment), part_window) + length("before"),
            "length": length("body"),
            "byte_start": sum_preceding(octet_length(fragment), part_window)
            + octet_length("before"),
            "byte_length": octet_length("body"),
        }
    )
    span = struct("start", "length", "byte_start", "byte_length")
    attachment = struct(
        "start", col("body").alias("placeholder"), "kind", "uri", "tokens"
    )
    fragments = sort_array(collect_list(struct("start", fragment.alias("piece"))))
    return offsets_df.groupBy("conv_id").agg(
        array_join(fragments["piece"], "").alias("text"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        sort_array(collect_list(when(isnotnull("kind"), attachment))).alias(
            "attachments"
        ),
        F.sum("cost").alias("n_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(substring_index(raw_turn, CONTENT, 1), TURN, -1)
        text = substring_index(raw_turn, CONTENT, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(text_bytes: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                substring(text_bytes, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            ),
        )

    # The one-element array makes Spark convert the text to bytes once rather than for every span.
    return array_join(transform(array(formatted.cast("binary")), extract_spans)[0], "")


def _rendered_part(kind: str | None, text: Column, tokens: Column) -> Column:
    kind_column = lit(kind).cast("string").alias("kind")
    return struct(kind_column, text.alias("text"), tokens.cast("long").alias("tokens"))


def _unit_count(size: Column) -> Column:
    return greatest(ceil(size), lit(1))
