"""Tests for tokenization and packing against the reference tokenizer and brute-force subset sum."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstat.llm import queries, stages, tokenizing
from shelfstat.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_patterns,
)
from shelfstat.llm.tokenizing import tokenize_and_split
from tests.llm import corpora
from tests.odd_data import read_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4)


def validated_sequence_lengths(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the token counts."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    return [sum(piece.length for piece in sequences[n]) for n in range(len(sequences))]


@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_is_optimal(counts, capacity):
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in counts.items())
    )
    subset = solve_subset_sum(sorted(counts), counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_patterns_use_every_piece_once_at_any_scale(counts, scale):
    counts, used = {length: n * scale for length, n in counts.items()}, Counter()
    for pattern, repeats in plan_patterns(counts, 40):
        assert sum(pattern.elements()) <= 40
        used.update({length: n * repeats for length, n in pattern.items()})
    assert used == counts


@pytest.mark.usefixtures("as_if_large")
def test_packing_handles_skewed_lengths_duplicate_rows_and_phases(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(600)] + [64] * 200 + [1] * 300
    pieces = [
        (n % 50, length, rng.choice([None, 1])) for n, length in enumerate(lengths)
    ]
    invalid_pieces = [(None, None, 0), (0, 65, 0), (0, 0, 0)]
    pieces_df = corpora.table(
        spark, pieces + invalid_pieces, "offset int, length int, part int"
    )
    packed = pack_pieces(pieces_df, 64, "part").collect()
    assigned = sorted(
        (p for p in packed if p.offset is not None), key=lambda p: p.sequence_id
    )
    assert len(packed) - len(assigned) == len(invalid_pieces)
    sequence_lengths = validated_sequence_lengths(assigned, 64)
    assert sum(sequence_lengths) == sum(lengths) > 0.97 * 64 * len(sequence_lengths)
    phases = [piece.part or 0 for piece in assigned]
    assert phases == sorted(phases)


def test_edge_case_texts_round_trip_through_packed_sequences(spark, tokenizer_file):
    texts = [
        None,
        "",
        "It's\x0bΟΔΟΣ e ́\xa0x\x1c<|endoftext|>'s\x00",
        "書" * 900,
        "ab cd. " * 3000,
    ]
    texts += ["a ` b` `c", " ".join(f"w{n}" for n in range(300))]
    docs_df = corpora.table(spark, list(enumerate(texts)))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_file, 100, 2, by_word=True), 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    token_ids = {
        n: np.frombuffer(row.ids, "<u4").tolist() for n, row in sequences.items()
    }
    for n, row in sequences.items():
        assert token_ids[n][row.n_tokens :] == [7] * (100 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "start").collect():
        tokens_by_doc[piece.doc_id] += token_ids[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [2] for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected


def test_word_encoding_matches_full_text_encoding_with_small_cache(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_ROWS", 50)
    rng = random.Random(2)
    encoder = tokenizing._Encoder(Tokenizer.from_file(tokenizer_file), {})
    words = [
        *corpora.words(rng, 60),
        "`",
        "a\x00",
        *("a" * n for n in range(1, 40)),
        "1234567890",
    ]
    for count in [0, *range(0, 300, 5)]:
        texts = pa.array([" ".join(rng.choices(words, k=count)), None, ""])
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_packs_sample_documents(spark, sample_dir, tokenizer_file):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = []
    encode = Tokenizer.from_file(tokenizer_file).encode
    for doc in read_rows(sample_dir, "documents"):
        token_ids = np.array(
            encode(doc["text"], add_special_tokens=False).ids + [2], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = validated_sequence_lengths(pieces, 4096)
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tokenizer_file):
    byte_bpe_path = os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="independently"):
        tokenize_and_split(
            corpora.table(spark, []), byte_bpe_path, 100, 2, by_word=True
        )


@pytest.mark.usefixtures("tokenizer_file")
def test_empty_table(spark):
    assert (
        pack_pieces(stages.tokenize_documents(corpora.table(spark, [])), 4096).collect()
        == []
    )
