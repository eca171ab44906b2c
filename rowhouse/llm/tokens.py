"""Encode texts and count their tokens using a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowhouse.llm.batches import iter_byte_chunks, iter_texts
from rowhouse.storage.location import AnyPath, Location

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The vocabulary's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII whitespace code points, and the last two UTF-8 bytes of each as an integer.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in _MULTIBYTE_SPACES
]

# This delimiter cannot occur in a word, since a space after a non-space character ends the word.
_END_OF_WORD = "\0 "

_COUNT_BATCH_BYTES = 1 << 23


class Tokenizer:
    """A BPE tokenizer loaded from a file with one base64 token and its rank per line.

    Defaults to ``DEFAULT_RANK_FILE`` in the ``TOKENIZER_DIR`` directory. There are no special
    tokens, so their strings are encoded as ordinary text. A null text has no tokens.
    """

    def __init__(self, spark: SparkSession, rank_file: AnyPath | None = None) -> None:
        if rank_file is None:
            rank_file = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        lines = map(
            bytes.split, Location.of(spark, rank_file).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._ranks = spark.sparkContext.broadcast(ranks)
        self.end_of_text = max(ranks.values()) + 1

    def count(self, text: Column) -> Column:
        """Return the exact token count, encoding each distinct word only once per chunk of texts."""
        ranks = self._ranks
        special_tokens = {_END_OF_WORD: self.end_of_text}

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _build_encoding(ranks.value, special_tokens)
            for texts in batches:
                chunks = iter_byte_chunks(texts, _COUNT_BATCH_BYTES)
                yield pa.array(
                    np.concatenate(
                        [_count_tokens(chunk, encoding) for _, chunk in chunks]
                    )
                )

        return F.arrow_udf(count_tokens, "bigint")(text)

    def encode(self, text: Column) -> Column:
        ranks = self._ranks

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _build_encoding(ranks.value, {}).encode_ordinary
            for texts in batches:
                tokens = [
                    np.array(encode(text), np.int32) for text in iter_texts(texts)
                ]
                yield pa.array(tokens, pa.list_(pa.int32()))

        return F.arrow_udf(encode_batches, "array<int>")(text)


def _count_tokens(
    texts: pa.LargeBinaryArray, encoding: tiktoken.Encoding
) -> np.ndarray:
    """Count the tokens in each text, encoding all distinct words in a single call."""
    words, offsets = _split_words(texts)
    words = words.dictionary_encode()
    joined_words = _END_OF_WORD.encode().join(
        [*words.dictionary.to_numpy(zero_copy_only=False), b""]
    )
    tokens = encoding.encode_to_numpy(
        joined_words.decode(errors="replace"), allowed_special="all"
    )
    word_ends = np.flatnonzero(tokens == encoding.encode_single_token(_END_OF_WORD))
    counts = np.diff(word_ends, prepend=-1) - 1
    return np.diff(np.append(0, np.cumsum(counts[words.indices.to_numpy()]))[offsets])


def _split_words(texts: pa.LargeBinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with their leading whitespace, and each text's offset into it.

    ``SPLIT_PATTERN`` always splits where whitespace begins, so a text's token count is the sum over
    its words. This holds for any subset of those boundaries; only ASCII whitespace is used here.
    """
    _, offset_buffer, byte_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(byte_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1])
    last_bytes = data[word_ends - 1].astype(np.uint16) << 8 | data[word_ends]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends + 1] = ~np.isin(last_bytes, _MULTIBYTE_SPACE_SUFFIXES)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        texts.type, len(word_offsets) - 1, buffers
    ), np.searchsorted(word_offsets, text_offsets)


def _build_encoding(
    ranks: dict[bytes, int], special_tokens: dict[str, int]
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
