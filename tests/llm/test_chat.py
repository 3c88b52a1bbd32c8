"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql.functions import col

from shelfstat.llm import chat
from shelfstat.llm.queries import chat_digests
from shelfstat.llm.tables import load
from tests.compare import get_physical_plan, rows
from tests.llm import corpora

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [
    chat.TURN,
    chat.CONTENT,
    chat.END,
    "<|image_1|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
]


def make_adversarial_text(rng):
    fragments = [
        *CONTROL_TOKENS,
        *"<[\\\\|/s>$ \n😀",
        "INST]",
        "<<SYS>>",
        "<\\|",
        "end|>",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(9)))


def expected_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = [
        (c, t is None, t or 0, role or "", text or "") for c, t, role, text in turns
    ]
    sorted_turns = sorted(normalized, key=lambda turn: (str(turn[0]), *turn[1:]))
    for conv_id, group in groupby(sorted_turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(full_text), len(loss_text), sha256(
            loss_text
        )


def test_escape_neutralizes_control_tokens_and_round_trips(spark):
    rng = random.Random(1)
    plain_text = "a < b, list[0], C:\\temp, <b>bold</b>"
    texts_df = spark.createDataFrame(
        zip([plain_text, *(make_adversarial_text(rng) for _ in range(3000))]),
        "text string",
    )
    escaped_col = chat.escape(col("text"))
    actual = rows(texts_df.select("text", escaped_col, chat.unescape(escaped_col)))
    assert actual[0] == (plain_text, plain_text, plain_text)
    assert all(text == unescaped for text, _, unescaped in actual)
    assert not any(
        token in escaped for _, escaped, _ in actual for token in CONTROL_TOKENS
    )


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(2)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "a\nb<",
        chat.CONTENT,
    ]
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "書" * 300_000,
            *(make_adversarial_text(rng) for _ in range(600)),
        ]
    ]
    turns += turns[:40] + [(-1, turn, "assistant", "again") for turn in range(3000)]
    actual = rows(chat_digests(corpora.table(spark, turns, TURNS_SCHEMA)))
    assert {row[:5] for row in actual} == set(expected_digests(turns))


def test_sample_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = load(spark, sample_dir, "conversations")
    plan = get_physical_plan(chat_digests(turns_df))
    assert plan.count("hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert {row[:5] for row in rows(chat_digests(turns_df))} == set(
        expected_digests(rows(turns_df))
    )


def test_attachments_become_numbered_placeholders_excluded_from_loss(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "書?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "<s>"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video"},
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    schema = f"conv_id int, turn int, role string, parts array<{chat.PART_TYPE}>"
    [result] = chat.format_conversations(spark.createDataFrame(turns, schema)).collect()
    assert result.text == (
        "<|turn|>user<|content|><|image_1|>\n書?\n<|audio_2|><|end|>"
        "<|turn|>assistant<|content|><\\s>\n<|document_3|>\n<|document_4|><|end|>"
        "<|turn|>user<|content|><|end|>"
    )
    expected_token_counts = [("a.png", 3), ("b.wav", 38), ("c.pdf", 512), (None, 256)]
    assert [
        (part.uri, part.tokens) for part in result.attachments
    ] == expected_token_counts
    assert all(
        result.text.startswith(part.placeholder, part.start)
        for part in result.attachments
    )
    assert [result.text[span.start :][: span.length] for span in result.loss_spans] == [
        "<\\s>"
    ]
    assert result.n_tokens == 3 + 38 + 512 + 256 + 2 + 3 * 4


def test_empty_table(spark):
    assert rows(chat_digests(corpora.table(spark, [], TURNS_SCHEMA))) == []
