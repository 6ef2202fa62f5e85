"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.llm.batches import flat_bytes, slice_batches_by_bytes
from modelyard.llm.rows import text_or_empty
from modelyard.plans.arrays import concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_BATCH_BYTES = 2**22
WORDS_PER_BATCH = 200
# Inserted between words encoded in one call, so that the token ids can be split by word afterwards.
WORD_SEPARATOR = " \x01 "
MAX_CACHED_WORDS = 1_000_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` and return one ``(doc_id, piece, start, length, ids)`` row per piece.

    Each document is encoded without adding special tokens, then ``eos_id`` is appended. Only documents longer than
    ``max_tokens`` are split, into pieces of that length plus a remainder. ``ids`` holds little-endian uint32 values.
    ``tokenizer_path`` is read on the driver and its contents are broadcast to the executors.

    Set ``by_word`` for a tokenizer that discards whitespace and encodes words independently. Each task then caches
    the encoding of each word, which produces the same ids several times faster.

    A null or empty text yields one piece containing only ``eos_id``. Document ids may be null, and duplicate rows
    yield duplicate pieces. Empty input returns no rows, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = (_WordEncoder if by_word else _TextEncoder)(
            Tokenizer.from_str(tokenizer_json.value)
        )
        for batch in slice_batches_by_bytes(batches, "text", MAX_BATCH_BYTES):
            ids, ends = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, ends, eos_id),
                np.diff(ends, prepend=0) + 1,
                max_tokens,
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(n_pieces)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    offsets = np.cumulative_sum(
        lengths * TOKEN_ID_DTYPE.itemsize, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following period or comma, so that punctuated words reuse the cached encoding."""
    data, offsets = flat_bytes(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    splits = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    buffers = [
        None,
        pa.py_buffer(offsets + splits.searchsorted(offsets)),
        pa.py_buffer(np.insert(data, splits, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


class _TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        encoded = [self.ids_of(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


class _WordEncoder(_TextEncoder):
    """Encodes distinct words and keeps their token ids in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        if len(self.ids_of(" \t\n")):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )
        self.divider = self.ids_of(WORD_SEPARATOR)
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str("a.b,c")
            if tokenizer.pre_tokenizer
            else []
        )
        self.cuts_at_punctuation = [part for part, _ in parts] == list("a.b,c")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > MAX_CACHED_WORDS:
            self._forget()
        if self.cuts_at_punctuation:
            texts = _separate_punctuation(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, value_set=words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        encoded = self.ids.take(cache_indices[words.indices.to_numpy()])
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            word_lists.offsets.to_numpy()[1:]
        ].astype(np.int64)

    def _learn(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._ids_of_each(word_list[i : i + WORDS_PER_BATCH])
            for i in range(0, len(words), WORDS_PER_BATCH)
        ]
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays(
            [self.ids, *encoded]
        )

    def _ids_of_each(self, words: list[str]) -> pa.Array:
        """Encode all words in one call, falling back to one call per word if the separator is ambiguous."""
        ids = self.ids_of(WORD_SEPARATOR.join(["", *words, ""]))
        if (
            len(self.divider) != 1
            or len(sep_idx := np.flatnonzero(ids == self.divider)) != len(words) + 1
        ):
            return pa.array([self.ids_of(word) for word in words], self.ids.type)
        return pa.ListArray.from_arrays(
            (sep_idx - np.arange(len(sep_idx))).astype(np.int32),
            np.delete(ids, sep_idx),
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
