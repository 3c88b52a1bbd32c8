"""Tokenize documents and split them into chunks of token ids."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfstat.llm import arrays
from shelfstat.llm.arrays import Texts
from shelfstat.llm.frames import named

ID_TYPE = np.dtype("<u4")

# Each worker caches words in a hash table with cells as wide as a token id: 48 MB for 16-bit ids.
# A row stores the word, then its token ids; its last two bytes are the token count and word length.
# A word that does not fit in a row is not cached, so it has to be tokenized again when it recurs.
_ROWS, _ROW = 3 << 19, 16
_WORDS_PER_CALL = 64
_SEPARATOR = " ` "
_PROBE = "It's 42 ΟΔΟΣ,\tone\n\nTwo\r\n  e ́ (three)\x0b.\x0cNew York "

# Concatenated token ids, and the token count of each text or word.
Encoded = tuple[np.ndarray, np.ndarray]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only sequences longer than ``capacity``.

    Returns the ``keep`` columns with ``start, length, doc_tokens`` and ``ids``, the chunk's token
    ids as little-endian uint32. ``by_word`` enables a word-level cache. It produces the same ids,
    but requires a tokenizer that drops whitespace and never merges tokens across it.

    Null or empty text yields one chunk containing only ``end_id``; texts are never truncated.
    Rows are not deduplicated by id. Other columns are ignored; empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _Encoder(tokenizer, {})
    probe = pa.array([_PROBE])
    if by_word and not np.array_equal(
        encoder.by_word(probe)[0], encoder.whole(probe)[0]
    ):
        raise ValueError(f"{tokenizer_file} does not tokenize words independently.")
    # A Python worker loads a broadcast once, so its word cache persists across tasks.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    passthrough_df = docs.select(*map(named, keep))
    texts_df = docs.select(
        *map(named, keep), named(text_col).cast("binary").alias("ids")
    )
    schema = f"{passthrough_df.schema.toDDL()}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_batches, shared, capacity, end_id, by_word), schema
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, cache: dict[str, np.ndarray]):
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        if "words" not in cache:
            dtype = (
                np.uint16 if max(tokenizer.get_vocab().values()) < 1 << 16 else ID_TYPE
            )
            cache["words"] = np.zeros((_ROWS, _ROW), dtype)
        self._table = cache["words"]
        self._separator = self._encode([_SEPARATOR])[0]

    def whole(self, contents: pa.Array) -> Encoded:
        return self._encode(_decode_strings(contents))

    def by_word(self, contents: pa.Array) -> Encoded:
        texts = Texts.of(contents)
        starts, ends, bounds = arrays.split_words(texts)
        dtype = self._table.dtype
        row_bytes = self._table[0].nbytes
        keys = arrays.pack_byte_ranges(texts.data, starts, ends, row_bytes // 8)
        slots = (
            arrays.hash_ranges(texts.data, starts, ends) % np.uint64(_ROWS)
        ).astype(int)
        rows = self._table.take(slots, axis=0)
        word_cells = -((starts - ends) // dtype.itemsize)
        id_offsets = _ROW * np.arange(len(rows)) + word_cells
        counts = rows.view(np.uint8)[:, -2].astype(int)

        misses = np.flatnonzero((_word_keys(rows) != keys).any(axis=1))
        uncached_words = texts.cut(starts[misses], ends[misses]).dictionary_encode()
        new_ids, new_counts = self._words(_decode_strings(uncached_words.dictionary))
        counts[misses] = new_counts[uncached_words.indices.to_numpy()]
        id_offsets[misses] = (
            rows.size
            + arrays.lengths_to_offsets(new_counts)[uncached_words.indices.to_numpy()]
        )
        buffer = np.concatenate([rows.ravel(), new_ids.astype(dtype)])

        misses = misses[word_cells[misses] + counts[misses] < _ROW]
        entries = keys[misses].view(dtype)
        positions = arrays.concat_ranges(
            _ROW * np.arange(len(misses)) + word_cells[misses], counts[misses]
        )
        entries.put(
            positions, buffer[arrays.concat_ranges(id_offsets[misses], counts[misses])]
        )
        entries.view(np.uint8)[:, -2] = counts[misses]
        self._table[slots[misses]] = entries
        ids = buffer[arrays.concat_ranges(id_offsets, counts)].astype(ID_TYPE)
        return ids, np.diff(arrays.lengths_to_offsets(counts)[bounds])

    def _words(self, words: Sequence[str]) -> Encoded:
        """Encode words in separator-joined batches, or separately if the separator is ambiguous."""
        parts = [self._encode([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = self._encode([_SEPARATOR.join([*batch, ""])])
            separator_idx = (
                np.flatnonzero(ids == self._separator)
                if len(self._separator) == 1
                else ()
            )
            if len(separator_idx) == len(batch):
                parts.append(
                    (
                        ids[ids != self._separator],
                        np.diff(separator_idx, prepend=-1) - 1,
                    )
                )
            else:
                parts.append(self._encode(batch))
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def _encode(self, texts: Sequence[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), int
        )


def _word_keys(rows: np.ndarray) -> np.ndarray:
    """Extract the word keys from cache rows, in the format of :func:`arrays.pack_byte_ranges`."""
    byte_view = rows.view(np.uint8)
    masks = 255 * np.tri(byte_view.shape[1], k=-1, dtype=np.uint8)
    masks[:, -1] = 255
    return rows.view(np.uint64) & masks.view(np.uint64).take(byte_view[:, -1], axis=0)


def _decode_strings(contents: pa.Array) -> list[str]:
    values = contents.cast("binary").to_numpy(zero_copy_only=False)
    return [(data or b"").decode(errors="replace") for data in values]


def _tokenize_batches(
    shared: Broadcast,
    capacity: int,
    end_id: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(*shared.value)
    for batch in arrays.iter_chunks(batches, "ids"):
        ids, token_counts = (encoder.by_word if by_word else encoder.whole)(
            batch["ids"]
        )
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        start = capacity * arrays.concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        length = np.minimum(capacity, token_counts[doc_idx] - start)
        passthrough = batch.drop_columns("ids").take(doc_idx)
        chunk_cols = {
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_idx],
        }
        chunk_cols["ids"] = Texts(
            ids.view(np.uint8), arrays.lengths_to_offsets(length * ids.itemsize)
        ).column()
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns, strict=True))
            | chunk_cols
        )
