"""Detect training documents that contain benchmark passages, allowing for word substitutions.

A *spaced seed* hashes the words at the ``#`` positions of a mask such as ``##-####`` and ignores
the rest (Ma, Tromp and Li, 2002). With suitable masks, every overlap within the substitution limit
has at least one exact seed match. Documents and benchmark items are therefore joined on their
seeds, and only the resulting candidates are verified in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.llm.batches import WordHashes, iter_text_chunks, combine_hashes
from rowhouse.llm.documents import DOC_KEY, exclude_documents
from rowhouse.operators.frames import summarize, with_column_no_pushdown
from rowhouse.operators.skew import lookup_join
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder

# Cap the Bloom filter at 2 ** 22 blocks of 8 bytes (32 MB), regardless of benchmark size.
MAX_FILTER_ADDRESS_BITS = 22

_PROBE_SHIFTS = (0, 6, 12, 18)

SeedFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matcher for overlaps of ``window`` consecutive words with up to ``max_substitutions``.

    Masks that could miss such an overlap are rejected. A benchmark item shorter than the window
    must match over its full length, with the substitution limit scaled proportionally and rounded
    down. Such items use their own lower-weight masks.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "#" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with '#', and fit the window")
        seed_positions = [
            {start + offset for offset in offsets}
            for offsets in self._places
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(
                    f"the masks miss an overlap with the words {substituted} replaced"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words by which an overlap can start before its seed."""
        return self.window - min(map(len, self.masks))

    @property
    def _places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    def _allowance(self, size: int | np.ndarray) -> int | np.ndarray:
        return size * self.max_substitutions // self.window

    def _short_places(self, size: int) -> list[range]:
        """Return disjoint masks for a short item, as offsets from its first word.

        There is one more mask than allowed substitutions, so at least one matches exactly.
        """
        n_masks = self._allowance(size) + 1
        return [range(start, size, n_masks) for start in range(n_masks)]

    def cut(
        self,
        words: WordHashes,
        short_sizes: Sequence[int],
        seed_filter: SeedFilter | None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per mask, the text index, position, hash and context of each selected seed.

        The context holds the surrounding word hashes, zero-padded at text boundaries. Without a
        ``seed_filter``, the texts are treated as benchmark items, and the masks for each of the
        ``short_sizes`` apply only to items of that size.
        """
        hashes = words.hashes()
        masks = [(None, offsets) for offsets in self._places]
        masks += [
            (size, offsets)
            for size in short_sizes
            for offsets in self._short_places(size)
        ]
        for size, offsets in masks:
            seeds = combine_hashes(hashes, offsets)
            if seed_filter:
                starts = seed_filter(seeds)
            elif size:
                starts = words.offsets[:-1][np.diff(words.offsets) == size]
            else:
                starts = np.arange(len(seeds))
            starts = starts[
                words.texts_of(starts) == words.texts_of(starts + offsets[-1])
            ]
            text_ids = words.texts_of(starts)
            text_start = words.offsets[text_ids]
            text_end = words.offsets[text_ids + 1]
            context_idx = starts[:, None] + np.arange(-self.lead, self.window)
            in_bounds = (context_idx >= text_start[:, None]) & (
                context_idx < text_end[:, None]
            )
            yield text_ids, starts - text_start, seeds[starts], hashes[
                context_idx * in_bounds
            ] * in_bounds

    def verify(self, doc_contexts: pa.Array, item_contexts: pa.Array) -> pa.Array:
        """Return the overlap's ``start`` (relative to the seed) and ``size`` for each seed hit."""
        shape = (-1, self.lead + self.window)
        doc_words, item_words = (
            side.flatten().to_numpy().reshape(shape)
            for side in (doc_contexts, item_contexts)
        )
        in_bounds = (doc_words != 0) & (item_words != 0)
        matches = in_bounds & (doc_words == item_words)
        is_overlap = sliding_window_view(in_bounds, self.window, axis=1).all(axis=2)
        n_matches = sliding_window_view(matches, self.window, axis=1).sum(axis=2)
        is_overlap &= n_matches >= self.window - self.max_substitutions
        start = is_overlap.argmax(axis=1)
        size = (shape[1] - is_overlap[:, ::-1].argmax(axis=1) - start) * is_overlap.any(
            axis=1
        )

        item_size = np.count_nonzero(item_words, axis=1)
        is_short_match = (item_size < self.window) & (
            in_bounds.sum(axis=1) == item_size
        )
        is_short_match &= matches.sum(axis=1) >= item_size - self._allowance(item_size)
        start = np.where(is_short_match, in_bounds.argmax(axis=1), start) - self.lead
        size = np.where(is_short_match, item_size, size)
        return pa.StructArray.from_arrays([start, size], ["start", "size"])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_overlap_words, item_ids`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace.
    An item shorter than the window must match over its full length: by default with at most one
    substitution, or exactly if it has fewer than 7 words. There is no minimum length, so a one-word
    item matches every occurrence of that word. All items that share a matched passage are listed.

    Null and empty texts never match, on either side. Duplicate rows each get the same result.
    An empty benchmark flags no documents, and empty ``docs`` returns no rows.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds)
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc")
        .join(overlaps, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "n_words IS NOT NULL AS contaminated",
            "coalesce(n_words, 0L) AS n_overlap_words",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    return exclude_documents(docs, _find_overlaps(docs, benchmark, seeds))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``doc, n_words, item_ids`` for each contaminated document."""

    def verify_overlaps(doc_contexts: pa.Array, item_contexts: pa.Array) -> pa.Array:
        return seeds.verify(doc_contexts, item_contexts)

    with scratch_folder(docs.sparkSession) as scratch:
        items = benchmark.selectExpr("item_id AS doc", "text")
        items = _extract_seeds(items, seeds, range(1, seeds.window))
        contexts = summarize(
            items, ["seed", "words AS item_words"], "collect_set(doc) AS item_ids"
        )
        contexts = contexts.selectExpr("*", "xxhash64(seed, item_words) AS context")
        contexts, n_contexts = materialize_measured(contexts, scratch, "count(*)")
        item_seeds = contexts.drop("item_ids")
        context_items = contexts.select("context", "item_ids")
        sizes = item_seeds.selectExpr(
            "size(array_remove(item_words, 0L)) AS n"
        ).distinct()
        short_sizes = [row.n for row in sizes.where(f"n < {seeds.window}").collect()]
        texts = docs.selectExpr(f"{DOC_KEY} AS doc", "text")
        candidates = _extract_seeds(
            texts, seeds, short_sizes, _build_bloom_filter(item_seeds, n_contexts)
        )
        candidates = materialize(candidates, scratch)

        overlap = F.arrow_udf(verify_overlaps, "start bigint, size bigint")(
            "words", "item_words"
        )
        hits = with_column_no_pushdown(
            lookup_join(candidates, item_seeds, "seed"), "overlap", overlap
        )
        verified = hits.where("overlap.size > 0").select(
            "doc", "at", "overlap", "context"
        )
        spans = "collect_set(struct(at + overlap.start AS start, overlap.size))"
        word_positions = (
            f"flatten(transform({spans}, s -> sequence(s.start, s.start + s.size - 1)))"
        )
        doc_overlaps = summarize(
            lookup_join(materialize(verified, scratch), context_items, "context"),
            ["doc"],
            f"size(array_distinct({word_positions})) AS n_words",
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids",
        )
        return materialize(doc_overlaps)


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    short_sizes: Sequence[int],
    seed_filter: SeedFilter | None = None,
) -> DataFrame:
    """Expand ``doc, text`` rows into one ``doc, at, seed, words`` row per seed."""

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_start, chunk in iter_text_chunks(batch["text"]):
                parts = zip(*seeds.cut(WordHashes(chunk), short_sizes, seed_filter))
                rows, position, seed, context = (
                    np.concatenate(part).view(np.int64) for part in parts
                )
                if len(rows):
                    offsets = np.arange(len(rows) + 1) * context.shape[1]
                    words = pa.ListArray.from_arrays(offsets, context.ravel())
                    doc = batch["doc"].take(chunk_start + rows)
                    yield pa.record_batch(
                        {"doc": doc, "at": position, "seed": seed, "words": words}
                    )

    template = texts.selectExpr(
        "doc", "0L AS at", "0L AS seed", "array(bigint(NULL)) AS words"
    )
    return texts.mapInArrow(extract_partition_seeds, template.schema)


def _build_bloom_filter(wanted: DataFrame, n_seeds: int) -> SeedFilter:
    """Build and broadcast a Bloom filter over the ``wanted`` seeds to reduce shuffle volume.

    There are no false negatives. An oversized benchmark only sends more false positives to the join.
    """
    address_bits = min(n_seeds.bit_length() + 1, MAX_FILTER_ADDRESS_BITS)
    address = f"shiftrightunsigned(seed, {64 - address_bits}) AS address"
    probes = (
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    nonzero_blocks = summarize(
        wanted, [address], f"bit_or({' | '.join(probes)}) AS bits"
    ).toArrow()
    bitset = np.zeros(1 << address_bits, np.int64)
    bitset[nonzero_blocks["address"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    broadcast_bitset = wanted.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        bits = broadcast_bitset.value[(seeds >> (64 - address_bits)).view(np.int64)]
        hits = np.flatnonzero(bits != 0)
        for shift in _PROBE_SHIFTS:
            hits = hits[(bits[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
        return hits

    return filter_seeds
