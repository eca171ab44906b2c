"""Helpers for tasks that work through Arrow batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays take some forty times the bytes of their texts. At this size they stay in cache.
CHUNK_BYTES = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def iter_byte_chunks(
    texts: pa.Array, n_bytes: int
) -> Iterator[tuple[int, pa.LargeBinaryArray]]:
    """Runs of whole texts of about ``n_bytes``, each after the index of its first text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(encoded).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield start, encoded[start:stop]


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The ``byte_chunks`` of about ``CHUNK_BYTES``, decoded."""
    for start, chunk in iter_byte_chunks(texts, CHUNK_BYTES):
        yield start, [text.decode(errors="replace") for text in chunk.to_pylist()]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """The texts one by one, with an empty one for null."""
    return (text for _, chunk in iter_text_chunks(texts) for text in chunk)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


class WordHashes:
    """The runs of letters, marks and digits in some texts, as hashes that ignore case.

    The words of text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``. The hash is a
    polynomial, so one running sum over the characters gives the hash of any word or stem.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
        codes = _hash_code_points(points.astype(np.intp))
        edges = np.flatnonzero(np.diff(codes != 0))
        self._before, self._last = edges[::2], edges[1::2]
        self._sums = np.cumsum(codes * _powers(_HASH_BASE, len(codes)))
        self._scales = _powers(_HASH_BASE_INVERSE, len(codes))[self._before]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self._before, text_starts)

    @property
    def lengths(self) -> np.ndarray:
        return self._last - self._before

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``stem`` characters."""
        last = (
            self._last if stem is None else np.minimum(self._last, self._before + stem)
        )
        return (self._sums[last] - self._sums[self._before]) * self._scales

    def texts_of(self, words: np.ndarray) -> np.ndarray:
        """The index of the text that each of these words is in."""
        return np.searchsorted(self.offsets, words, side="right") - 1


def combine_hashes(hashes: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """For each word, one hash of the words that lie the ascending ``places`` after it."""
    combined = np.zeros(max(len(hashes) - places[-1], 0), np.uint64)
    for place, factor in zip(places, mix(np.array(places, np.uint64) + 1) | 1):
        combined += hashes[place : place + len(combined)] * factor
    return mix(combined)


def _hash_code_points(points: np.ndarray) -> np.ndarray:
    """A scrambled number for each character of a word, alike for both cases, and 0 for others."""
    counts = np.bincount(points)
    letters = [
        p for p in np.flatnonzero(counts) if unicodedata.category(chr(p))[0] in "LMN"
    ]
    table = np.zeros(len(counts), np.uint64)
    table[letters] = mix(np.array([ord(chr(p).lower()[0]) for p in letters], np.uint64))
    return table[points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
